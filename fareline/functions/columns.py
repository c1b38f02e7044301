"""Column expressions shared by the models and questions.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.schemas import MONEY

# Payment type codes and their labels; any other code (or null) has no label.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_to_bigint(c: Column | str) -> Column:
    """Round a numeric code half away from zero and make it a bigint.

    Codes arrive as doubles (``1.0``) when a month's file had gaps.  NaN,
    infinities and values beyond the bigint range become null instead of
    failing the job.
    """
    x = _col(c).cast("double")
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, F.round(x, 0)).try_cast("bigint")


def to_money(c: Column | str) -> Column:
    """Money and distances as ``decimal(38,9)``; NaN becomes null."""
    return _col(c).try_cast(MONEY)


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``, null as empty text."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def timestamp_text(c: Column | str) -> Column:
    """A wall-clock timestamp as ``YYYY-MM-DD HH:MM:SS`` (fractions of a second dropped).

    A ``timestamp_ntz`` cast to text involves no time zone, unlike
    ``date_format``, which goes through the session zone and would move a
    wall-clock time that falls in a daylight-saving gap.
    """
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def month_text(c: Column | str) -> Column:
    """The ``YYYY-MM`` of a wall-clock timestamp or date, without any time zone."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 7)


def trip_key(key: Column | str, pickup: Column | str) -> Column:
    """The trip key: MD5 of '<key>-<pickup time>'."""
    return surrogate_key(key, timestamp_text(pickup))


def payment_label(c: Column | str) -> Column:
    """Label of a payment type code; null outside 1-6."""
    code = _col(c)
    expr = None
    for value, label in PAYMENT_TYPE_LABELS.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None
                else expr.when(code == value, F.lit(label)))
    return expr


def trunc_day(c: Column | str) -> Column:
    """Midnight of a timestamp's day, as ``timestamp_ntz``."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def trunc_month(c: Column | str) -> Column:
    """Midnight of the first day of a timestamp's month, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First day of a timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from ``start`` to ``end`` as a double.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval, which is
    wall-clock arithmetic with no time zone or daylight-saving shift.  Nulls
    pass through; negative durations are kept.
    """
    return (_col(end) - _col(start)).cast("decimal(24,6)").cast("double")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional hours from ``start`` to ``end``."""
    return duration_seconds(start, end) / F.lit(3600.0)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional minutes from ``start`` to ``end``."""
    return duration_seconds(start, end) / F.lit(60.0)


def decimal_mean(c: Column | str) -> Column:
    """Mean of a decimal column as a double: exact decimal sum over the count."""
    x = _col(c)
    return F.sum(x).cast("double") / F.count(x)


def is_null_or_nan(c: Column | str, floating: bool) -> Column:
    """True when a value is missing: null, or NaN for floating-point columns."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if floating else x.isNull()
