"""The demand forecast on made-up trips."""

from datetime import datetime, timedelta

from fareline.plans.forecast import zone_demand_forecast
from tests.test_edge_cases import zones

START = datetime(2021, 3, 1)
SCHEMA = "service_type string, pickup_locationid long, pickup_datetime timestamp_ntz"


def test_forecast_covers_every_hour_and_knows_only_the_past(spark):
    steady = [("Yellow", 1, START + timedelta(weeks=week, hours=5, minutes=59)) for week in range(-8, 0) for _ in range(3)]
    outside = [("Yellow", 1, START - timedelta(weeks=8, seconds=1)), ("Yellow", 1, START + timedelta(weeks=1)), ("FHV", 1, None)]
    week = [("Yellow", 1, START + timedelta(hours=5))] * 7 + [("Green", 2, START)]

    def run(trips):
        rows = zone_demand_forecast(spark.createDataFrame(trips, SCHEMA), zones(spark), START).collect()
        assert len({row[:3] for row in rows}) == len(rows) == 3 * 4 * 168
        return {row[:3]: row[3:] for row in rows}

    found, blind = run(steady + outside + week), run(steady + outside)
    assert found["Yellow", 1, START + timedelta(hours=5)] == (3.0, 7)
    assert found["Green", 2, START] == (0.0, 1)
    assert sum(actual for _, actual in found.values()) == 8
    assert {key: row[0] for key, row in found.items()} == {key: row[0] for key, row in blind.items()}
    assert sum(forecast for forecast, _ in found.values()) == 3
