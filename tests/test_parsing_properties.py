"""Strict field parsing agrees with a plain-Python statement of the rules on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.sources.csv_lines import parse_field

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
WHOLE = re.compile(r"-?[0-9]+(\.0+)?")
DECLARED_INT = re.compile(r"-?[0-9]+(\.0)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def expected(text, kind):
    if text is None or text == "":
        return None
    if kind == "text":
        return text
    if kind == "double":
        return float(text) if NUMBER.fullmatch(text) else None
    if kind == "bigint":
        if not WHOLE.fullmatch(text):
            return None
        value = int(text.split(".")[0])
        return value if -2**63 <= value < 2**63 else None
    if kind == "int":
        if not DECLARED_INT.fullmatch(text):
            return None
        value = int(text.split(".")[0])
        return value if -2**31 <= value < 2**31 else None
    if kind == "timestamp":
        if not STAMP.fullmatch(text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None


fields = st.one_of(
    st.text(alphabet="0123456789-. :abcE\t", max_size=12),
    st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{1,4})?", fullmatch=True),
    st.from_regex(r"[0-9]{1,6}\.0{1,3}", fullmatch=True),
    st.from_regex(r"-?[0-9]{9,11}(\.0)?", fullmatch=True),
    st.from_regex(r"20[0-9]{2}-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-5][0-9]:[0-6][0-9]", fullmatch=True),
    st.none(),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fields, min_size=50, max_size=120))
def test_parsing_matches_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    kinds = ["text", "double", "bigint", "int", "timestamp"]
    rows = df.select("t", *[parse_field(F.col("t"), k).alias(k) for k in kinds]).collect()
    for row in rows:
        for kind in kinds:
            assert row[kind] == expected(row.t, kind), (row.t, kind, row[kind])
