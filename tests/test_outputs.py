"""What the writing jobs leave behind: tables, audits, violations and versions."""

from __future__ import annotations

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from loyaltyspark import jobs
from loyaltyspark.plans import models as mdl
from loyaltyspark.plans import publish as pub
from loyaltyspark.plans import reports as rep
from loyaltyspark.plans import schema
from loyaltyspark.plans.clean import CleanTables
from loyaltyspark.sources.catalog import publish_tables
from loyaltyspark.sources.tables import read_table
from loyaltyspark.streaming import members as member_stream
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def only_folder(parent) -> str:
    (name,) = os.listdir(parent)
    return os.path.join(parent, name)


@pytest.mark.parametrize("job, table, checks", [
    (jobs.clean_members, "members", 8), (jobs.clean_activity, "activity", 8), (jobs.clean_calendar, "calendar", 4),
])
def test_cleaning_job_writes_table_and_audit(spark, small, tmp_path, job, table, checks):
    result = job(spark, small, output_dir=str(tmp_path))
    folder = only_folder(tmp_path)
    assert rows_of_spark(spark.read.parquet(f"{folder}/{table}")) == rows_of_spark(result) != []
    audit = rows_of_spark(spark.read.parquet(f"{folder}/audit"))
    assert len(audit) == checks and set(audit) <= set(rows_of_spark(jobs.cleaning_audit(spark, small)))


def test_cleaning_stops_before_any_write(spark, small, tmp_path):
    t = CleanTables(spark, small)
    t.activity = t.activity.withColumn("loyalty_number", F.lit(-1).cast("bigint"))
    with pytest.raises(pub.IntegrityError):
        pub.run_cleaning(t, str(tmp_path))
    assert os.listdir(tmp_path) == []


def test_one_name_per_label(spark):
    rows = [("Évreland", "Female", 1.0), ("EVRELAND", "Male", 2.0), ("evreland", "FEMALE", 3.0)]
    members = spark.createDataFrame(rows, "province string, gender string, clv double").withColumn("clv", F.col("clv").cast("decimal(12,2)"))
    got = {(r.province, r.gender): r.member_count for r in rep.member_distribution(members).collect()}
    assert got == {("EVRELAND", "FEMALE"): 2, ("EVRELAND", "Male"): 1}


def test_churn_scores_ignore_later_activity(spark, small):
    t = CleanTables(spark, small)
    last = t.activity.agg(F.max("activity_date")).first()[0]
    changed = t.activity.withColumn("total_flights", F.when(F.col("activity_date") == F.lit(last), 99).otherwise(F.col("total_flights")))
    before, after = (rows_of_spark(mdl.churn_features(t.members, a)) for a in (t.activity, changed))
    assert before == after != []


def test_member_stream_inserts_new_keys_only(spark, small, tmp_path):
    lines = read_table(spark, small, schema.MEMBERS_RAW)
    half = lines.agg(F.max("line_no")).first()[0] // 2
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    for part in (lines.where(F.col("line_no") <= half), lines.where(F.col("line_no") > half)):
        part.write.mode("append").parquet(landing)
        member_stream.start_member_load(spark.readStream.schema(lines.schema).parquet(landing), out, checkpoint).awaitTermination()
    assert rows_of_spark(member_stream.members_table(spark, out)) == rows_of_spark(CleanTables(spark, small).members)


def test_caseless_tables_compare_text_without_case_and_accents(spark):
    counts = jobs.publish_caseless_tables(spark, data_dir("sf0.001"), database="caseless_test")
    rows = {(r.table_name, r.column_name): r for r in counts.collect()}
    assert len(rows) == 12
    assert all(r.published_values <= r.exact_values <= r.row_count for r in rows.values())
    members = spark.table("caseless_test.members")
    for column in ("province", "loyalty_card"):
        folded = {unicodedata.normalize("NFD", v).encode("ascii", "ignore").lower() for (v,) in members.select(column).distinct().collect()}
        assert rows["members", column].published_values == len(folded)
        assert spark.sql(f"SELECT {column} FROM caseless_test.members GROUP BY {column}").count() == len(folded)
    upper = spark.sql("SELECT count(*) FROM caseless_test.members WHERE loyalty_card = 'STAR'").first()[0]
    lower = spark.sql("SELECT count(*) FROM caseless_test.members WHERE loyalty_card = 'star'").first()[0]
    assert upper == lower > 0
    # Publishing again replaces the tables.
    again = jobs.publish_caseless_tables(spark, data_dir("sf0.001"), database="caseless_test")
    assert sorted(again.collect()) == sorted(rows.values())


def test_repaired_activity_holds_the_same_member_months(spark, tmp_path):
    jobs.repair_double_loads(spark, data_dir("sf0.001"), output_dir=str(tmp_path))
    repaired = spark.read.parquet(str(next(tmp_path.iterdir()) / "activity"))
    clean = jobs.clean_activity(spark, data_dir("sf0.001"))
    keys = ["loyalty_number", "activity_date"]
    assert repaired.columns == clean.columns
    assert sorted(repaired.select(*keys).collect()) == sorted(clean.select(*keys).collect())


def test_a_bad_line_leaves_all_tables_of_the_last_delivery(spark, tmp_path):
    """The lines are made up for the test."""
    good = {"members": "1,A,P,C,Z,F,Bachelor,10.00,Single,Star,5.00,Standard,2017-01-01,\\N\n", "calendar": "2017-01-01,2017-01-01,2017-01-01,2017-01-01\n",
            "activity": "1,2017-01-01,1,2,3.00,4,5.00\n", "dictionary": 'members,city,"home, city"\n'}
    bad = good | {"members": 2 * good["members"], "activity": good["activity"] + "1,unknown,1,2,3.00,4,5.00\n"}
    deliveries = []
    for number, lines in enumerate((bad, good, bad, bad | {"activity": 3 * good["activity"]})):
        deliveries.append({name: str(tmp_path / f"{number}-{name}.csv") for name in lines})
        for name, path in deliveries[-1].items():
            with open(path, "w") as file:
                file.write(",".join(c for c, _ in schema.PUBLISHED_TYPES[name]) + "\n" + lines[name])
    found = pub.replace_tables_safely(spark, deliveries, "replaced", str(tmp_path / "tables")).collect()
    seen = {(r.delivery, r.table_name): (r.status, r.visible_rows) for r in found}
    assert [seen[n, "activity"] for n in (1, 2, 3, 4)] == [("failed", 0), ("loaded", 1), ("failed", 1), ("loaded", 3)]
    assert [seen[n, "members"] for n in (1, 2, 3, 4)] == [("failed", 0), ("loaded", 1), ("failed", 1), ("loaded", 2)]
    rejected = spark.read.parquet(str(tmp_path / "tables" / "rejected")).collect()
    assert {(r.delivery, r.table_name) for r in rejected} == {(1, "activity"), (3, "activity")} and all("unknown" in r.line for r in rejected)


def test_a_failed_refresh_keeps_the_earlier_tables(spark, tmp_path):
    publish_tables(spark, [("parent", spark.range(3)), ("child", spark.range(4))], "refreshed", str(tmp_path / "first"))
    broken = spark.range(5).select(F.raise_error(F.lit("a bad line")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="a bad line"):
        publish_tables(spark, [("parent", spark.range(9)), ("child", broken)], "refreshed", str(tmp_path / "second"))
    assert (spark.table("refreshed.parent").count(), spark.table("refreshed.child").count()) == (3, 4)


def test_loaded_tables_join_without_a_shuffle(spark, small, tmp_path):
    jobs.load_clean_tables(spark, small, output_dir=str(tmp_path), database="bucketed_test")
    members, activity = spark.table("bucketed_test.members"), spark.table("bucketed_test.activity")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = members.join(activity.groupBy("loyalty_number").agg(F.sum("distance").alias("distance")), "loyalty_number")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        report = rows_of_spark(rep.tier_activity(members, activity))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert report == rows_of_spark(jobs.tier_activity(spark, small))


def test_approximate_quantiles_are_near_their_rank(spark, small):
    clean = CleanTables(spark, small)
    rows = clean.activity.where("distance IS NOT NULL").join(clean.members, "loyalty_number").select("loyalty_card", "distance").collect()
    found = jobs.approx_distance_quantiles(spark, small).collect()
    assert len(found) == 5 * len({r.loyalty_card for r in found}) > 0
    for r in found:
        values = [x.distance for x in rows if x.loyalty_card.lower() == r.loyalty_card.lower()]
        below, upto = sum(v < r.value for v in values), sum(v <= r.value for v in values)
        slack = 0.01 * len(values) + 1
        assert r["rows"] == len(values) and r.value in values
        assert below - slack <= r.quantile * len(values) <= upto + slack


def test_report_suite_writes_every_report(spark, small, tmp_path):
    summary = {r.report_name: r.row_count for r in jobs.exploratory_report_suite(spark, small, output_dir=str(tmp_path)).collect()}
    folder = only_folder(tmp_path)
    assert set(summary) == set(os.listdir(folder)) and len(summary) == 8
    for name in ("tier_value", "monthly_trend", "top_members"):
        written = rows_of_spark(spark.read.parquet(f"{folder}/{name}"))
        assert written == rows_of_spark(getattr(jobs, name)(spark, small)) and len(written) == summary[name]
