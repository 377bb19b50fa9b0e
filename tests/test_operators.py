"""Edge cases of the generic operators, each checked against a direct
Python statement of the rule. All rows are made up for the test."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loyaltyspark.functions.numbers import exact_ratio, parse_number, round_half_even, round_half_up
from loyaltyspark.functions.text import clean_text
from loyaltyspark.operators.cleaning import normalized_names, snake_case
from loyaltyspark.operators.dedup import count_extra_rows, keep_first
from loyaltyspark.operators.fill import forward_fill
from loyaltyspark.operators.graph import connected_components
from loyaltyspark.operators.parsing import as_whole, parse_number_columns
from loyaltyspark.operators.quantiles import exact_medians
from loyaltyspark.plans import schema
from loyaltyspark.plans.activity import PLAIN_ROW, parse_feed
from loyaltyspark.plans.reports import fold_labels


def test_clean_text_tokens(spark):
    values = ["NA", " NA ", " None ", "NONE", "\ta", "nan", "  ", "　x ", None, "a  b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == [None, "NA", None, "NONE", "a", None, None, "x", None, "a  b"]


def test_header_names():
    assert snake_case("Cost ($)") == "cost"
    assert snake_case("CamelCase") == "camelcase"
    assert snake_case("  Start of Year ") == "start_of_year"
    with pytest.raises(ValueError):
        normalized_names(["a b", "a-b"])
    with pytest.raises(ValueError):
        normalized_names(["$$"])


def test_number_parsing(spark):
    values = ["1e3", "1,000", "NaN", "12.0", "12.5", ".5", "-0.0000005", "2O17", "inf", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    parsed = parse_number_columns(df, {"n": "v"}).selectExpr("n", f"{as_whole('n')} AS k").collect()
    assert [r.n for r in parsed][:3] == [Decimal("1000"), None, None]
    assert [r.k for r in parsed][3:5] == [12, None]
    assert parsed[5].n == Decimal("0.5") and parsed[6].n == Decimal("0")
    assert parsed[7].n is None and parsed[8].n is None
    assert parsed[9].k is None


def test_rounding_modes(spark):
    df = spark.createDataFrame([(Decimal("2.665"), Decimal("-2.665"))], "a decimal(10,3), b decimal(10,3)")
    r = df.select(
        round_half_even(F.col("a"), 2).alias("even"), round_half_up(F.col("a"), 2).alias("up"),
        round_half_up(F.col("b"), 2).alias("up_neg"),
    ).first()
    assert (r.even, r.up, r.up_neg) == (Decimal("2.66"), Decimal("2.67"), Decimal("-2.67"))


def test_exact_ratio_against_fractions(spark):
    from fractions import Fraction

    rnd = random.Random(3)
    pairs = [(rnd.randint(-10**7, 10**7), rnd.randint(1, 999)) for _ in range(300)] + [(1, 8), (-1, 8), (5, 0)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(exact_ratio("a", "b", 2)).collect()]
    for (a, b), g in zip(pairs, got):
        if b == 0:
            assert g is None
            continue
        q = Fraction(a, b) * 100
        whole = int(abs(q) + Fraction(1, 2))
        assert g == Decimal(whole if q >= 0 else -whole) / 100


def test_count_extra_rows(spark):
    df = spark.createDataFrame([(None,), (None,), (None,), (1,), (1,), (2,)], "k long")
    assert count_extra_rows(df, ["k"]).first().extra == 3
    assert count_extra_rows(df.limit(0), ["k"]).first().extra == 0


def test_keep_first_skips_nothing_but_order(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 2, "a"), (2, 9, "c")], "k long, line long, v string")
    assert sorted(tuple(r) for r in keep_first(df, ["k"], "line").collect()) == [(1, 2, "a"), (2, 9, "c")]


def _brute_medians(rows):
    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    return {g: statistics.median(vs) for g, vs in groups.items()}


@pytest.mark.parametrize("strategy", ["discrete", "bucketed"])
def test_exact_medians(spark, strategy):
    rnd = random.Random(11)
    rows = [("hot", Decimal(rnd.randint(0, 5000)) / 4) for _ in range(4000)]
    rows += [("even", Decimal(v)) for v in (1, 2, 3, 10)] + [("one", Decimal("7.25"))]
    rows += [("empty", None), (None, Decimal(1)), ("odd", Decimal(5)), ("odd", Decimal(-3)), ("odd", Decimal(5))]
    df = spark.createDataFrame(rows, "g string, v decimal(24,6)")
    got = {r.g: r.median for r in exact_medians(df, ["g"], "v", strategy=strategy, buckets=16).collect()}
    expected = _brute_medians(rows)
    assert set(got) == set(expected)
    for g, m in expected.items():
        assert got[g] == Decimal(m), g
    overall = exact_medians(df, [], "v", strategy=strategy, buckets=16).first().median
    assert overall == Decimal(statistics.median([v for _, v in rows if v is not None]))


def test_forward_fill_across_buckets(spark):
    rows = [(1, "A"), (2, None), (3, None), (4, None), (5, None), (9, "B"), (10, None), (0, None)]
    df = spark.createDataFrame(rows, "line long, label string")
    out = forward_fill(df, "label", "line", out="filled", bucket_span=2)
    got = dict((r.line, r.filled) for r in out.collect())
    assert got == {0: None, 1: "A", 2: "A", 3: "A", 4: "A", 5: "A", 9: "B", 10: "B"}


def test_fold_labels(spark):
    df = spark.createDataFrame([("Québec", 1), ("quebec", 2), ("QUEBEC", 3), ("Ontario", 4)], "p string, n long")
    got = sorted(tuple(r) for r in fold_labels(df, ["p"], sums=["n"]).collect())
    assert got == [("Ontario", 4), ("QUEBEC", 6)]


def test_graph_helpers(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (3, 4)], "src long, dst long")
    comps = {r.key: r.component for r in connected_components(edges).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10}


@pytest.mark.parametrize(("text", "value"), [
    ("0.0000005000000000000000001", "0.000001"), ("-0.0000005000000000000000001", "-0.000001"),
    ("0.0000005000000000000000000", "0.000000"), ("0.0000015", "0.000002"), ("0.0000025", "0.000002"),
    ("0.00000149999999999999999999", "0.000001"), ("0.0000024999999999999999999", "0.000002"),
    ("0.0000034999999999999999999", "0.000003"), ("5.0000000000000000001e-7", "0.000001"), ("5e-7", "0.000000"),
    ("34999999999999999999e-25", "0.000003"), ("1e5", "100000.000000"), ("9" * 40, None), ("1,250", None),
])
def test_numbers_are_rounded_once(spark, text, value):
    one = spark.createDataFrame([(text,)], "text string")
    expected = value and Decimal(value)
    assert parse_number_columns(one, {"number": "text"}).first()["number"] == expected
    assert one.select(parse_number("text")).first()[0] == expected


def test_plain_feed_rows_parse_like_the_cleaned_ones(spark):
    """Padding sends a row through cleaning, which must give the values of the plain row."""
    rows = [
        ("7", "2017", "1", "3", "12.5", "0.000001", "0", "12."), ("123456789012345678", "2017", "012", "1", "1", "1", "1", "1"),
        ("7", "0999", "1", "1", "1", "1", "1", "1"), ("7", "2017", "13", "1", "1", "1", "1", "1"), ("5|2017", "1", None, "1", "1", "1", "1", "1"),
        ("7.0", "2017", "7", "-1", "n/a", "1.0000005", ".5", "12345678901234567.123456"), ("007", "2017", "07", "00", "1e3", "1", "1", None),
    ]
    columns = ", ".join(f"{c} string" for c in schema.ACTIVITY_TEXT_COLUMNS)
    plain = spark.createDataFrame(rows, columns).selectExpr("'f' AS source_file", "1L AS line_no", "timestamp '2017-02-02' AS received_at", "*")
    padded = plain.selectExpr("source_file", "line_no", "received_at", *[f"concat(' ', {c}, '\t') AS {c}" for c in schema.ACTIVITY_TEXT_COLUMNS])
    parsed = parse_feed(plain).collect()
    assert parsed == parse_feed(padded).collect()
    assert [(r.loyalty_number, str(r.activity_date)) for r in parsed] == [
        (7, "2017-01-01"), (123456789012345678, "2017-12-01"), (7, "None"), (7, "None"), (None, "None"), (7, "2017-07-01"), (7, "2017-07-01")]


def test_plain_feed_rows_skip_the_step_by_step_parse(spark):
    rows = spark.createDataFrame([("7|2017|1|3|12.5|0.10|0|0|", True), ("7|2017|1|3|n/a|0.10|0|0|", False), (" 7|2017|1|3|1|0|0|0|", False)], "fields string, plain boolean")
    assert rows.where(F.col("fields").rlike(PLAIN_ROW) != F.col("plain")).count() == 0
