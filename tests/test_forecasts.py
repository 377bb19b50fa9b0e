"""Flight forecasts: accuracy on held-out months, and no look ahead. The small tables are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loyaltyspark.plans import forecasts
from loyaltyspark.plans.clean import CleanTables
from tests.conftest import data_dir


def test_forecasts_beat_last_years_flights(spark):
    clean = CleanTables(spark, data_dir("sf0.01"), share_feed=True)
    rows = forecasts.flight_forecast(clean.members, clean.activity).collect()
    flights = {(r.loyalty_card, r.province, r.month): r.flights for r in forecasts.monthly_flights(clean.members, clean.activity).collect()}
    last = max(month for *_, month in flights)
    groups = {key[:2] for key in flights}
    assert len(rows) == 12 * len(groups) == len({(r.loyalty_card, r.province, r.month) for r in rows})
    error = yearly_error = 0
    for r in rows:
        assert r.forecast_flights >= 0 and r.is_test == (r.month <= last)
        if r.is_test:
            assert r.actual_flights == flights.get((r.loyalty_card, r.province, r.month), 0)
            error += abs(r.forecast_flights - r.actual_flights)
            yearly_error += abs(flights.get((r.loyalty_card, r.province, r.month.replace(year=r.month.year - 1)), 0) - r.actual_flights)
        else:
            assert r.actual_flights is None
    assert error < 0.7 * yearly_error


def _members(spark):
    return spark.createDataFrame([(1, "Star", "Québec"), (2, "star", "Quebec"), (3, "Nova", "Ontario")], "loyalty_number long, loyalty_card string, province string")


def _activity(spark, months: int, flights):
    dates = [dt.date(2015 + m // 12, m % 12 + 1, 1) for m in range(months)]
    return spark.createDataFrame([(k, d, flights(m)) for k in (1, 2, 3) for m, d in enumerate(dates)], "loyalty_number long, activity_date date, total_flights long")


def test_forecasts_do_not_look_ahead(spark):
    members, activity = _members(spark), _activity(spark, 24, lambda m: m + 1)
    changed = activity.withColumn("total_flights", F.when(F.col("activity_date") >= "2016-07-01", 1000).otherwise(F.col("total_flights")))
    found = [{tuple(r)[:3]: r.forecast_flights for r in forecasts.flight_forecast(members, a).where("is_test").collect()} for a in (activity, changed)]
    assert found[0] == found[1] and len(found[0]) == 12
    # April to June grew from 4 + 5 + 6 flights to 16 + 17 + 18.
    assert abs(found[0]["Star", "Quebec", dt.date(2016, 7, 1)] - 2 * 7 * 51 / 15) < 1e-9


def test_forecasts_of_short_histories(spark):
    members = _members(spark)
    for months in (1, 8):
        rows = forecasts.flight_forecast(members, _activity(spark, months, lambda m: 2)).collect()
        assert len(rows) == 24 and all(r.forecast_flights is not None for r in rows)
    assert {r.forecast_flights for r in rows if r.loyalty_card == "Nova"} == {2.0}
    assert forecasts.flight_forecast(members, _activity(spark, 1, lambda m: 2).where("false")).count() == 0
