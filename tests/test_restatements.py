"""Revenue as known at earlier dates, against building it from the files known by then."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fareline.plans.deliveries import deliveries_to_revenue
from fareline.plans.restatements import revenue_restatements
from tests.support import assert_same_rows
from tests.test_deliveries import ARRIVALS, LINES, ZONES, delivery, file_lines, taxi_line


def test_each_date_shows_the_revenue_of_the_files_known_before_it(spark):
    # Made-up files: a late one displaces a trip by a cheaper row, a later one by a row that ends
    # in an unknown zone; one arrives exactly at the start of a month; one is delivered twice.
    key = "2019-01-05 10:00:00"
    lines = (file_lines("green_a.csv", "green", taxi_line("green", key, 9), taxi_line("green", "", 4))
             + file_lines("green_b.csv", "green", taxi_line("green", key, 7), taxi_line("green", "2019-02-01 09:00:00", ""))
             + file_lines("green_c.csv", "green", taxi_line("green", key, 1, zone=0))
             + file_lines("yellow_d.csv", "yellow", taxi_line("yellow", key, 5), taxi_line("yellow", key, 5)))
    arrived = {"green_a.csv": (2019, 1, 20), "green_b.csv": (2019, 3, 1), "green_c.csv": (2019, 5, 31), "yellow_d.csv": (2019, 2, 28)}
    log = [(*delivery(i, name, name[:name.index("_")], lines)[:3], dt.datetime(*day), 1, "")
           for i, (name, day) in enumerate([*arrived.items(), ("green_a.csv", (2019, 9, 9)), ("green_none.csv", (2020, 1, 1))])]
    arrivals, lines = spark.createDataFrame(log, ARRIVALS), spark.createDataFrame(lines, LINES)
    zones = spark.createDataFrame([(1, "A", "North", "x"), (2, "A", "South", "x")], ZONES)

    found = [tuple(row) for row in revenue_restatements(arrivals, lines, zones).collect()]
    expected = []
    for month in range(2, 7):
        at = dt.datetime(2019, month, 1)
        name = f"restated_{month}"
        for table in spark.sql(f"SHOW TABLES LIKE '{name}_*'").collect():
            spark.sql(f"DROP TABLE IF EXISTS {table.tableName}")
        revenue = deliveries_to_revenue(arrivals.where(F.col("arrived_at") < F.lit(at).cast("timestamp_ntz")), lines, zones,
                                        tempfile.mkdtemp(prefix="restated-"), name)
        sums = revenue.groupBy("service_type", "revenue_month").agg(
            F.sum("total_monthly_trips"), F.sum("revenue_monthly_total_amount"))
        expected += [(at, *row) for row in sums.collect()]
    assert_same_rows(found, expected, "restatements")
    assert len({row[0] for row in found}) == 5
