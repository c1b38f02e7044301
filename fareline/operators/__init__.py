"""Reusable DataFrame operators: size-checked joins, deduplication, top-k, aggregates, estimates."""
