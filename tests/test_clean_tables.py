"""How the clean tables are shared between the jobs that read them. The rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

from loyaltyspark.plans import schema
from loyaltyspark.plans.clean import CleanTables


def test_shared_member_months_are_kept_in_files_not_in_memory(spark, tmp_path):
    row = dict(source_file="a.csv", line_no=1, received_at=datetime(2018, 2, 1), loyalty_number="7", year="2018", month="1", **dict.fromkeys(schema.ACTIVITY_MEASURES, "1.5"))
    member = dict.fromkeys(schema.MEMBER_TEXT_COLUMNS, "x") | {"line_no": 1, "loyalty_number": "7", "enrollment_year": "2017", "enrollment_month": "3"}
    spark.createDataFrame([row, row | {"line_no": 2}, row | {"loyalty_number": "8"}]).write.parquet(str(tmp_path / "flight_activity.parquet"))
    spark.createDataFrame([member]).write.parquet(str(tmp_path / "loyalty_history.parquet"))
    plain = CleanTables(spark, str(tmp_path))
    shared = {"feed_groups": CleanTables(spark, str(tmp_path), share_feed=True), "activity": CleanTables(spark, str(tmp_path), share_activity=True)}
    for name, tables in shared.items():
        stored = getattr(tables, name)
        assert not stored.storageLevel.useMemory
        assert not set(stored.inputFiles()) & set(tables.raw.activity().inputFiles())
        assert sorted(stored.collect()) == sorted(getattr(plain, name).collect()) != []
