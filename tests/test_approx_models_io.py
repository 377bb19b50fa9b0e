"""Approximate analyses against exact answers, model quality on held-out
members, CSV round trips and validation modes, on the sf0.01 tables."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loyaltyspark import jobs
from loyaltyspark.plans import approx as apx
from loyaltyspark.plans import models as mdl
from loyaltyspark.plans import publish as pub
from loyaltyspark.plans.clean import CleanTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    t = CleanTables(spark, data_dir("sf0.01"))
    t.members.persist()
    t.activity.persist()
    return t


def test_approx_active_members_within_five_percent(tables):
    exact = {r.activity_date: r.n for r in tables.activity.where("total_flights > 0").groupBy("activity_date")
             .agg(F.count_distinct("loyalty_number").alias("n")).collect()}
    est = {r.activity_month: r.flying_members_estimate
           for r in apx.approx_monthly_active_members(tables.activity).collect()}
    for month, value in est.items():
        truth = exact.get(month, 0)
        assert abs(value - truth) <= 0.05 * truth if truth else value == 0


def _rank_ok(values, picked, q, tol):
    n = len(values)
    values = sorted(values)
    lo = sum(v < picked for v in values) + 1
    hi = sum(v <= picked for v in values)
    target = q * n
    slack = max(1, tol * n)
    return lo - slack <= target <= hi + slack


def test_approx_salary_medians_rank(tables):
    lines = tables.member_lines.where("education IS NOT NULL AND salary IS NOT NULL")
    groups = {}
    for r in lines.select("education", "salary").collect():
        groups.setdefault(r.education, []).append(r.salary)
    for r in apx.approx_salary_medians(tables.member_lines).collect():
        assert r.salary_count == len(groups[r.education])
        assert _rank_ok(groups[r.education], r.approx_median, 0.5, 0.01)


def test_approx_top_distance_members(tables):
    per = {r.loyalty_number: r.d for r in tables.activity.groupBy("loyalty_number")
           .agg(F.sum("distance").alias("d")).collect()}
    total = sum(v for v in per.values() if v is not None)
    got = {r.loyalty_number: r.estimated_distance for r in apx.approx_top_distance_members(tables.activity).collect()}
    must = {k for k, v in per.items() if v is not None and v >= 0.001 * total}
    assert must <= set(got)
    assert all(per[k] >= 0.9 * 0.001 * total for k in got)
    assert all(abs(got[k] - per[k]) <= 0.0001 * total for k in got)


def test_churn_model_beats_chance(tables):
    scores, auc = mdl.churn_model(mdl.churn_features(tables.members, tables.activity))
    assert scores.count() == tables.members.count()
    assert auc > 0.55


def test_clv_model_and_segments(tables):
    features = mdl.member_features(tables.members, tables.activity).persist()
    scores, rmse = mdl.clv_model(features)
    assert scores.where("predicted_clv IS NULL").count() == 0
    assert rmse == rmse and rmse > 0
    segments = mdl.member_segments(features)
    assert segments.select("segment").distinct().count() == 4
    assert segments.count() == tables.members.count()


def test_export_members_round_trip(spark, tables, tmp_path):
    paths = pub.export_clean_csv(tables, str(tmp_path))
    text = pub.exported_members_text(spark, paths["members"])
    expected = tables.members.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")).alias(c) for c in tables.members.columns]
    )
    assert text.exceptAll(expected).count() == 0 and expected.exceptAll(text).count() == 0


@pytest.mark.parametrize("job, features", [
    ("member_segments", "member_features"), ("clv_model", "member_features"), ("churn_model", "churn_features"),
])
def test_fitting_does_not_compute_features_again(spark, monkeypatch, job, features):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(key):
        computed.add(1)
        return key

    def rows_computed_while_fitting(rows):
        before = computed.value
        read = [len(rows.collect()) for _ in range(2)]
        fitted.append((read, computed.value - before))
        return rows, None

    fitted = []
    monkeypatch.setattr(jobs, "CleanTables", lambda *_, **__: SimpleNamespace(members=None, activity=None))
    monkeypatch.setattr(mdl, features, lambda *_: spark.range(5).select(counted("id").alias("loyalty_number")))
    monkeypatch.setattr(mdl, job, rows_computed_while_fitting)
    getattr(jobs, job)(spark, "")
    assert fitted == [([5, 5], 0)]
