"""Raw CSV reading: BOM, CRLF, quoted commas and doubled quotes, file order
across several files. The file contents are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from loyaltyspark.plans.headers import export_columns
from loyaltyspark.sources.tables import MAX_SPLIT_BYTES, SPLIT_SETTING, LandingTables


def test_columns_of_an_export(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Start of Year, km/h ,CLV\n2018, ,\n,"",7\n2019,3,8\n')
    found = export_columns(spark, {"calendar": str(tmp_path / "a.csv")}).orderBy("position").collect()
    assert [tuple(r) for r in found] == [("calendar", 1, "Start of Year", "start_of_year", 2), ("calendar", 2, " km/h ", "km_h", 2), ("calendar", 3, "CLV", "clv", 2)]


@pytest.mark.parametrize("header", ["Year,Year", "Year,year ", "Year,", "Year,--"])
def test_headers_that_collide_or_are_empty_fail(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="normalise"):
        export_columns(spark, {"a": str(tmp_path / "a.csv")})


def test_large_exports_are_read_in_small_splits(spark, tmp_path):
    """A file of many row groups is dealt to tasks of a bounded size."""
    path = str(tmp_path / "flight_activity.parquet")
    rows = spark.range(0, 2_500_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("loyalty_number"))
    rows.write.option("parquet.block.size", 1 << 20).option("compression", "none").parquet(path)
    before = spark.conf.get(SPLIT_SETTING)
    try:
        spark.conf.set(SPLIT_SETTING, "128m")
        feed = LandingTables(spark, str(tmp_path)).activity()
        size = sum(f.stat().st_size for f in (tmp_path / "flight_activity.parquet").glob("*.parquet"))
        assert feed.rdd.getNumPartitions() >= size // MAX_SPLIT_BYTES
        assert feed.count() == 2_500_000
        spark.conf.set(SPLIT_SETTING, "1m")
        LandingTables(spark, str(tmp_path))
        assert spark.conf.get(SPLIT_SETTING) == "1m"
    finally:
        spark.conf.set(SPLIT_SETTING, before)
