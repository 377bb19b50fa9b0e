"""Cleaning, audit and reports on small hand-worked exports whose results were
worked out by hand from the cleaning rules. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loyaltyspark.plans import activity as act
from loyaltyspark.plans import members as mem
from loyaltyspark.plans import reference_tables as ref
from loyaltyspark.plans import reports as rep
from loyaltyspark.plans import schema

MEMBER_LINES = [
    "1,Canada,Ontario,Toronto,M1,Female,Bachelor,50000,Single,Star,1000,Standard,2016,1,,",
    "2,Canada, Ontario ,Ottawa,K1,Male,Bachelor,-10,Married,Star,2000,Standard,2016,5,2017,3",
    "3,Canada,Quebec,Laval,H1,Female,College,,Single,Star,3000,Standard,2017,6,2017,2",
    "4,Canada,Quebec,Laval,H2,Male,College,,Divorced,Nova,-5,2018 Promotion,2018,2,2018,13",
    "5,Canada,Ontario,Toronto,M2,Female,Master,90000,Married,Aurora,5000,Standard,2017,4,2017,4",
    "1,Canada,Ontario,Toronto,M1,Female,Bachelor,70000,Single,Aurora,9999,Standard,2016,1,,",
    "6,Canada,Ontario,Toronto,M3,Male,Master,100000,Single,Aurora,6000,Standard,2017,13,,",
    "x,Canada,Ontario,Toronto,M4,Male,Bachelor,84000,Single,Aurora,7000,Standard,2016,2,,",
    "7,Canada,Ontario, None ,M5,Male,Doctor,120000,Single,Aurora,8000,Standard,2016,3,,",
]

FEED_LINES = [
    "1,2017,1,2,1000,100,0,0",
    "1,2017,1,1,500.5,50.25,-3,0",
    "1,2017,2,4,2000,200,70,12.6",
    "2,2017,1,1,301.5,30,10,1.8",
    "3,2018,2,0,0,0,0,0",
    "6,2017,1,-1,100,10,0,0",
    "2,2017,0,1,100,10,0,0",
    ",2017,1,1,100,10,0,0",
]


def _fields(line: str) -> list[str | None]:
    return [v for v in line.split(",")]


@pytest.fixture(scope="module")
def raw_members(spark):
    rows = [(i + 1, *_fields(line)) for i, line in enumerate(MEMBER_LINES)]
    ddl = "line_no bigint, " + ", ".join(f"{c} string" for c in schema.MEMBER_TEXT_COLUMNS)
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def raw_feed(spark):
    received = dt.datetime(2018, 3, 5, tzinfo=dt.timezone.utc)
    rows = [("feed-a.csv", i + 1, received, *_fields(line)) for i, line in enumerate(FEED_LINES)]
    ddl = "source_file string, line_no bigint, received_at timestamp, " + ", ".join(
        f"{c} string" for c in schema.ACTIVITY_TEXT_COLUMNS
    )
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def members(raw_members):
    return mem.clean_members(raw_members).persist()


@pytest.fixture(scope="module")
def activity(raw_feed, members):
    return act.clean_activity(raw_feed, members).persist()


def test_clean_members(members):
    got = {r.loyalty_number: r for r in members.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    expected = {
        1: ("50000.00", "1000.00", dt.date(2016, 1, 1), None),
        2: ("70000.00", "2000.00", dt.date(2016, 5, 1), dt.date(2017, 3, 1)),
        3: ("60000.00", "3000.00", dt.date(2017, 6, 1), None),
        4: ("77000.00", None, dt.date(2018, 2, 1), None),
        5: ("90000.00", "5000.00", dt.date(2017, 4, 1), dt.date(2017, 4, 1)),
    }
    for key, (salary, clv, enrolled, cancelled) in expected.items():
        r = got[key]
        assert r.salary == Decimal(salary)
        assert r.clv == (Decimal(clv) if clv else None)
        assert (r.enrollment_date, r.cancellation_date) == (enrolled, cancelled)
    assert got[1].loyalty_card == "Star"
    assert got[2].province == "Ontario"


def test_clean_activity(activity):
    got = sorted(tuple(r) for r in activity.collect())
    assert got == [
        (1, dt.date(2017, 1, 1), 3, 1500, Decimal("150.25"), 0, Decimal("0.00")),
        (1, dt.date(2017, 2, 1), 4, 2000, Decimal("200.00"), 70, Decimal("12.60")),
        (2, dt.date(2017, 1, 1), 1, 302, Decimal("30.00"), 10, Decimal("1.80")),
        (3, dt.date(2018, 2, 1), 0, 0, Decimal("0.00"), 0, Decimal("0.00")),
    ]


def test_dictionary(spark):
    rows = [
        (1, None, "lead", "Before any table"),
        (2, "Trips", "id", "Key, unique"),
        (3, None, "km", "Length"),
        (4, None, "km", "Length"),
        (5, "People", "id", "Key"),
        (6, "None", "km", "Length"),
    ]
    raw = spark.createDataFrame(rows, "line_no bigint, table_label string, field string, description string")
    got = sorted(ref.clean_dictionary(raw).collect(), key=lambda r: (r.table_name or "", r.field))
    assert [(r.table_name, r.field) for r in got] == [
        (None, "lead"), ("People", "id"), ("People", "km"), ("Trips", "id"), ("Trips", "km"),
    ]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports(members, activity):
    d = Decimal
    assert _rows(rep.tier_value(members)) == [
        ("Aurora", 1, d("5000.00"), d("90000.00"), d("90000.00"), d("90000.00")),
        ("Star", 3, d("2000.00"), d("60000.00"), d("50000.00"), d("70000.00")),
        ("Nova", 1, None, d("77000.00"), d("77000.00"), d("77000.00")),
    ]
    assert _rows(rep.member_distribution(members)) == [
        ("Ontario", "Female", 2, d("3000.00")), ("Ontario", "Male", 1, d("2000.00")),
        ("Quebec", "Female", 1, d("3000.00")), ("Quebec", "Male", 1, None),
    ]
    assert _rows(rep.tier_activity(members, activity)) == [("Star", 8, 3802, d("950.50"))]
    assert _rows(rep.monthly_trend(activity)) == [(2017, 1, 4, 1802), (2017, 2, 4, 2000), (2018, 2, 0, 0)]
    assert _rows(rep.redemption_by_education(members, activity)) == [
        ("Bachelor", d("380.25"), 80, d("14.40"), d("21.04")), ("College", d("0.00"), 0, d("0.00"), None),
    ]
    assert _rows(rep.cohort_churn(members)) == [
        (2016, 2, 1, d("50.00")), (2017, 2, 1, d("50.00")), (2018, 1, 0, d("0.00")),
    ]
    assert sorted(_rows(rep.status_behavior(members, activity))) == [
        ("Active", 3, d("2.33"), d("116.75")), ("Churned", 2, d("1.00"), d("30.00")),
    ]
    assert _rows(rep.top_members(members, activity)) == [
        (1, "Toronto", "Ontario", "Star", d("1000.00"), 7, 3500),
        (2, "Ottawa", "Ontario", "Star", d("2000.00"), 1, 302),
        (3, "Laval", "Quebec", "Star", d("3000.00"), 0, 0),
    ]
