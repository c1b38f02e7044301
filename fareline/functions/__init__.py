"""Column expressions and user-defined functions for trip data."""

from fareline.functions.columns import (
    PAYMENT_TYPE_LABELS,
    code_to_bigint,
    decimal_mean,
    duration_hours,
    duration_minutes,
    duration_seconds,
    is_null_or_nan,
    month_start,
    month_text,
    payment_label,
    surrogate_key,
    timestamp_text,
    to_money,
    trip_key,
    trunc_day,
    trunc_month,
)
