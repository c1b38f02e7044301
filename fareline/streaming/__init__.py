"""Structured Streaming jobs: the monthly catch-up, live yellow revenue and daily FHV pickups."""
