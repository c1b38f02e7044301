"""Delivered files: checks, loads that happen once, and the revenue built from them.

All files and deliveries here are made up for the test.
"""

import datetime as dt
import hashlib
import tempfile

import pytest

from fareline.plans import deliveries
from fareline.plans.deliveries import TripStore, delivery_intake, deliveries_to_revenue
from fareline.schemas import FHV_RAW_COLUMNS, GREEN_RAW_COLUMNS, YELLOW_RAW_COLUMNS
from fareline.sources.tables import read_table

LINES = "file_name string, line_no long, line string"
ARRIVALS = ("arrival_id long, file_name string, service string, arrived_at timestamp_ntz, "
            "byte_size long, md5 string")
ZONES = "LocationID int, Borough string, Zone string, service_zone string"
HEADERS = {"green": GREEN_RAW_COLUMNS, "yellow": YELLOW_RAW_COLUMNS, "fhv": FHV_RAW_COLUMNS}


def taxi_line(service, pickup, total, vendor=1, zone=1):
    values = dict.fromkeys(HEADERS[service], "")
    values |= {"VendorID": vendor, "PULocationID": zone, "DOLocationID": 2, "total_amount": total}
    values |= {name: pickup for name in HEADERS[service] if name.endswith("pickup_datetime")}
    return ",".join(str(values[name]) for name in HEADERS[service])


def file_lines(name, service, *data):
    return [(name, i, line) for i, line in enumerate([",".join(HEADERS[service]), *data], 1)]


def delivery(number, name, service, lines, day=1, **changed):
    text = "".join(f"{line}\n" for file, _, line in lines if file == name).encode()
    row = {"size": len(text), "md5": hashlib.md5(text).hexdigest().upper()} | changed
    return (number, name, service, dt.datetime(2020, 1, day), row["size"], row["md5"])


@pytest.fixture
def fresh(spark):
    """A folder and a table name that no other test uses."""
    folder = tempfile.mkdtemp(prefix="deliveries-")
    return folder, "t" + hashlib.md5(folder.encode()).hexdigest()[:8]


def _revenue(frame):
    return sorted((r.revenue_zone, r.revenue_month.month, r.service_type, r.total_monthly_trips,
                   int(r.revenue_monthly_total_amount)) for r in frame.collect())


def test_files_are_taken_in_once_and_revenue_follows(spark, fresh, monkeypatch):
    zones = spark.createDataFrame([(1, "A", "North", "x"), (2, "A", "South", "x")], ZONES)
    first = file_lines("green_a.csv", "green", taxi_line("green", "2019-01-05 10:00:00", 7), "",
                       taxi_line("green", "2019-01-06 10:00:00", 5) + ",surplus")
    # The second file brings a better row for a known trip, and a late one.
    second = file_lines("yellow_b.csv", "yellow", taxi_line("yellow", "2019-02-01 00:00:00", 4)) + file_lines(
        "green_c.csv", "green", taxi_line("green", "2019-01-05 10:00:00", 6), taxi_line("green", "2019-01-07 09:00:00", 1))

    def run(lines, *names):
        log = [(i, name, name.split("_")[0], None, None, None) for i, name in enumerate(names)]
        return _revenue(deliveries_to_revenue(spark.createDataFrame(log, ARRIVALS), spark.createDataFrame(lines, LINES),
                                              zones, *fresh))

    loads = lambda: spark.table(f"{fresh[1]}_files").orderBy("file_name").select("file_name", "load_id", "loaded_rows")
    assert run(first, "green_a.csv", "green_a.csv", "green_never.csv", "fhv_x.csv") == [("North", 1, "Green", 1, 7)]
    assert [tuple(r) for r in loads().collect()] == [("green_a.csv", 1, 1)]
    everything = ["green_a.csv", "yellow_b.csv", "green_c.csv", "yellow_b.csv"]
    expected = [("North", 1, "Green", 2, 7), ("North", 2, "Yellow", 1, 4)]

    # Stopped after the trips are stored but before the ledger names them.
    write = TripStore._write
    def stop(self, rows, table, load):
        if table == self.ledger:
            raise InterruptedError
        return write(self, rows, table, load)
    monkeypatch.setattr(TripStore, "_write", stop)
    with pytest.raises(InterruptedError):
        run(first + second, *everything)
    assert TripStore(spark, *fresh).trips("green").count() == 1
    monkeypatch.setattr(TripStore, "_write", write)

    # Stopped between load and build.
    monkeypatch.setattr(deliveries, "monthly_zone_revenue", lambda facts: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(first + second, *everything)
    monkeypatch.undo()
    assert run(first + second, *everything) == expected
    assert [tuple(r) for r in loads().collect()] == [("green_a.csv", 1, 1), ("green_c.csv", 2, 2), ("yellow_b.csv", 2, 1)]

    # With nothing new, nothing is built again.
    monkeypatch.setattr(deliveries, "monthly_zone_revenue", lambda facts: 1 / 0)
    assert run(first + second, *everything) == expected


def test_bad_deliveries_are_set_aside_and_the_others_load(spark, fresh):
    row = taxi_line("green", "2019-01-05 10:00:00", 7)
    lines = [*file_lines("a.csv", "green", row, row, "", row + ",x", "é"), *file_lines("b.txt", "green", row),
             *file_lines("c.csv", "fhv", "B1,2019-01-01 00:00:00,,1,2,,"), *file_lines("d.csv", "yellow", row),
             ("e.csv", 2, row), *file_lines("g.csv.gz", "yellow"), *file_lines("s.csv", "green", row)]
    log = [delivery(1, "a.csv", "green", lines, day=3), delivery(2, "a.csv", "green", lines, day=2, size=1),
           delivery(3, "a.csv", "green", lines, day=2), delivery(4, "a.csv", "green", lines, day=2),
           delivery(5, "b.txt", "green", lines), delivery(6, "c.csv", "fhv", lines),
           delivery(7, "d.csv", "green", lines), delivery(8, "e.csv", "green", lines),
           delivery(9, "f.csv", "green", lines), delivery(10, "g.csv.gz", "yellow", lines),
           delivery(11, "s.csv", "boat", lines), delivery(12, "s.csv", "green", lines, md5=None)]
    expected = [(1, "repeated", None, 0), (2, "rejected", "size", 0), (3, "loaded", None, 3),
                (4, "repeated", None, 0), (5, "rejected", "suffix", 0), (6, "loaded", None, 1),
                (7, "rejected", "columns", 0), (8, "rejected", "columns", 0), (9, "rejected", "missing", 0),
                (10, "loaded", None, 0), (11, "rejected", "service", 0), (12, "rejected", "checksum", 0)]
    for _ in range(2):
        found = delivery_intake(spark.createDataFrame(log, ARRIVALS),
                                spark.createDataFrame(lines, LINES).repartition(5), *fresh)
        assert sorted((r.arrival_id, r.status, r.reason, r.loaded_rows) for r in found.collect()) == expected
        assert TripStore(spark, *fresh).trips("green").count() == 3
        assert spark.table(f"{fresh[1]}_rejected").count() == 7


def test_empty_delivery_log(spark, fresh):
    assert delivery_intake(spark.createDataFrame([], ARRIVALS), spark.createDataFrame([], LINES), *fresh).count() == 0


def test_files_are_described_across_batches(spark):
    lines = [(name, i, f"{name} line {i} ä") for name in ("a", "b", "c") for i in range(1, 400)]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = deliveries.describe_files(spark.createDataFrame(lines, LINES).repartition(6)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert {r.file_name: (r.header, r.text_bytes, r.text_md5) for r in found} == {
        name: (f"{name} line 1 ä", len(text), hashlib.md5(text).hexdigest()) for name in ("a", "b", "c")
        for text in ["".join(f"{line}\n" for file, _, line in lines if file == name).encode()]}
