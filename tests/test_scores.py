"""Member scores against a count of the better members. The few added rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from loyaltyspark.plans import scores
from loyaltyspark.plans.clean import CleanTables
from tests.conftest import data_dir


def scored_by_counting(members: list, activity: list) -> set[tuple]:
    latest = max((a.activity_date for a in activity), default=None)
    months: dict[int, list[tuple[int, int]]] = {}
    for a in activity:
        since = (latest.year - a.activity_date.year) * 12 + latest.month - a.activity_date.month
        months.setdefault(a.loyalty_number, []).append((since, a.total_flights or 0))
    rows = []
    for m in members:
        if m.cancellation_date is None:
            own = months.get(m.loyalty_number, [])
            rows.append((m.loyalty_number, min((s for s, n in own if n > 0), default=None), sum(n for s, n in own if s < 12), m.clv))

    def score(values: list) -> list[int]:
        order = sorted((float("-inf") if v is None else v for v in values), reverse=True)
        first = {}
        for place, v in enumerate(order):
            first.setdefault(v, place)
        return [5 - 5 * first[float("-inf") if v is None else v] // len(values) for v in values]

    marks = zip(score([None if r[1] is None else -r[1] for r in rows]), score([r[2] for r in rows]), score([r[3] for r in rows]), strict=True)
    return {(*row, *mark) for row, mark in zip(rows, marks, strict=True)}


def test_scores_equal_a_count_of_better_members(spark):
    clean = CleanTables(spark, data_dir("sf0.001"))
    expected = scored_by_counting(clean.members.collect(), clean.activity.collect())
    assert {tuple(r) for r in scores.rfm_scores(clean.members, clean.activity).collect()} == expected


def test_scores_of_few_members(spark):
    members = spark.createDataFrame([(1, 5.0, None), (2, 5.0, None), (3, None, None), (4, 9.0, dt.date(2018, 1, 1))], "loyalty_number long, clv double, cancellation_date date")
    activity = spark.createDataFrame([(1, dt.date(2018, 3, 1), 2), (2, dt.date(2017, 1, 1), 1), (9, dt.date(2018, 5, 1), 1)], "loyalty_number long, activity_date date, total_flights long")
    expected = scored_by_counting(members.collect(), activity.collect())
    assert {tuple(r) for r in scores.rfm_scores(members, activity).collect()} == expected
    assert scores.rfm_scores(members.limit(0), activity.limit(0)).count() == 0
