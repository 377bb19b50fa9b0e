"""Every job with reference SQL returns the same rows as that SQL, on the real tables."""

from __future__ import annotations

import pytest

from loyaltyspark import jobs
from loyaltyspark.plans.reference_sql import QUERIES
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    expected = rows_of_duck(duck(folder), QUERIES[name])
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches, mismatches[:5]
