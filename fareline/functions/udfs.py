"""The two user-defined function surfaces: a vectorised Python UDF and a SQL function.

Pipelines use :func:`fareline.functions.columns.duration_hours`, which stays in
the JVM; the Pandas UDF exists for users who apply their own Python logic to
two timestamp columns and want Arrow batches rather than row-at-a-time calls.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fareline.functions.columns import PAYMENT_TYPE_LABELS


@F.pandas_udf(FloatType())
def trip_duration_hours_udf(start: pd.Series, end: pd.Series) -> pd.Series:
    """Hours between two timestamps as a 32-bit float, computed on Arrow batches."""
    return ((end - start).dt.total_seconds() / 3600.0).astype("float32")


def register_payment_label_function(spark: SparkSession,
                                    name: str = "payment_type_description") -> str:
    """Define a temporary SQL function that labels payment type codes.

    After this call, SQL can use ``payment_type_description(payment_type)``.
    The body is a SQL expression, so it is inlined and code-generated.
    """
    cases = " ".join(f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPE_LABELS.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(payment_type BIGINT) "
        f"RETURNS STRING RETURN CASE payment_type {cases} END"
    )
    return name
