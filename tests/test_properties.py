"""Laws of the cleaning jobs on the real tables, and the shape of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loyaltyspark import jobs
from loyaltyspark.plans import activity as act
from loyaltyspark.plans import schema
from loyaltyspark.plans.clean import CleanTables
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def tables(spark):
    return CleanTables(spark, data_dir(SMALL))


def test_merge_preserves_totals(tables):
    typed = act.usable_rows(tables.feed)
    merged = act.merge_member_months(tables.feed)
    for m in schema.ACTIVITY_MEASURES:
        before = typed.agg(F.sum(m)).first()[0]
        after = merged.agg(F.sum(m)).first()[0]
        assert before == after, m
    assert typed.count() == merged.agg(F.sum("source_rows")).first()[0]


def test_keys_unique_and_no_orphans(tables):
    assert tables.members.groupBy("loyalty_number").count().where("count > 1").count() == 0
    assert tables.activity.groupBy(*schema.ACTIVITY_KEY).count().where("count > 1").count() == 0
    orphans = tables.activity.join(tables.members, "loyalty_number", "left_anti")
    assert orphans.count() == 0


def test_reconciliation_law(spark):
    for r in jobs.row_count_reconciliation(spark, data_dir(SMALL)).collect():
        assert r.raw_rows == r.dropped_incomplete + r.dropped_orphan + r.merged_repeats + r.clean_rows


@pytest.mark.parametrize("name", ["clean_members", "clean_activity", "tier_value", "cleaning_audit"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir(SMALL)
    baseline = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.catalog.clearCache()
        other = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert baseline == other


@pytest.mark.parametrize("name", ["clean_members", "clean_activity", "tier_activity", "top_members"])
def test_plans_stay_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir(SMALL))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
