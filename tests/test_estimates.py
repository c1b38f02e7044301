"""Estimates are checked against exact answers computed by brute force in DuckDB."""

import math

import pytest

from fareline.plans import estimates
from tests.support import duck_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_bases_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {r.pickup_month: (r.approx_bases, r.exact_rows)
           for r in estimates.run_approx_distinct_bases_by_month(spark, data).collect()}
    _, exact = duck_rows(data, "SELECT CAST(date_trunc('month', pickup_datetime) AS DATE), "
                               "count(DISTINCT dispatching_base_num), count(*) FROM fhv_tripdata "
                               "WHERE dispatching_base_num IS NOT NULL GROUP BY 1")
    assert set(got) == {m for m, _, _ in exact}
    for month, bases, rows in exact:
        approx, exact_rows = got[month]
        assert exact_rows == rows
        assert abs(approx - bases) <= 0.05 * bases


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_heavy_pickup_zones(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {(r.service_type, r.PULocationID): r.approx_trips
           for r in estimates.run_approx_top_pickup_zones(spark, data).collect()}
    sql = " UNION ALL ".join(
        f"SELECT '{s}', CAST(PULocationID AS BIGINT), count(*), sum(count(*)) OVER () FROM {t} GROUP BY 2"
        for s, t in (("Green", "green_tripdata"), ("Yellow", "yellow_tripdata"), ("FHV", "fhv_tripdata")))
    _, exact = duck_rows(data, sql)
    for service, zone, count, n in exact:
        if count >= 0.02 * n:
            assert abs(got[(service, zone)] - count) <= 0.001 * n
        if count < 0.01 * n:
            assert (service, zone) not in got
