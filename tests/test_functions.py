"""Scalar cleaning rules, including the deliberate quirks of the integer cleaner."""

import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchmart.functions import clean


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [("12", 12), ("0", 0), ("007", 7), ("+5", 5), ("2147483647", 2147483647), (" #12 ", 12), ("21.0", 210), ("-5", 5), ("1,250", 1250), ("72.5%", 725), ("n/a", None), ("", None),
     (None, None), ("1.2.3", 123), ("-", None)],
)
def test_clean_int(spark, raw, expected):
    assert one(spark, clean.clean_int, raw) == expected


def test_clean_int_overflow_raises(spark):
    with pytest.raises(Exception):
        one(spark, clean.clean_int, "99999999999")


@pytest.mark.parametrize(
    "raw, expected",
    [(" #12 ", Decimal("12")), ("21.0", Decimal("21")), ("-5", Decimal("-5")), ("72.5%", Decimal("72.5")),
     ("99999999999", Decimal("99999999999")), ("n/a", None), ("", None), (None, None)],
)
def test_clean_decimal(spark, raw, expected):
    got = one(spark, clean.clean_decimal, raw)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("raw", ["-", "1.2.3"])
def test_clean_decimal_junk_raises(spark, raw):
    with pytest.raises(Exception):
        one(spark, clean.clean_decimal, raw)


@pytest.mark.parametrize("raw, expected", [(" YES ", True), ("f", False), ("1.0", None), ("on", None), ("n/a", None), (None, None)])
def test_parse_bool(spark, raw, expected):
    assert one(spark, clean.parse_bool, raw) == expected


@pytest.mark.parametrize("raw, expected", [("2020-3-8", datetime.date(2020, 3, 8)), ("08/03/2020", datetime.date(2020, 3, 8)),
                                           (" 2016-01-04 ", datetime.date(2016, 1, 4)), ("", None), ("  ", None), (None, None)])
def test_parse_date(spark, raw, expected):
    assert one(spark, clean.parse_date, raw) == expected


def test_parse_date_impossible_day_raises(spark):
    with pytest.raises(PySparkException):
        one(spark, clean.parse_date, "2020-02-30")


def test_trim_keeps_non_breaking_space(spark):
    assert one(spark, clean.blank_to_null, "  Alpha  ") == "Alpha "
    assert one(spark, clean.blank_to_null, "   ") is None


@pytest.mark.parametrize("w, n, expected", [(201, 400, 0.503), (1, 3, 0.333), (2, 3, 0.667), (0, 5, 0.0), (5, 5, 1.0)])
def test_rate3_rounds_half_up(spark, w, n, expected):
    df = spark.createDataFrame([(w, n)], "w long, n long")
    assert df.select(clean.rate3(F.col("w"), F.col("n"))).first()[0] == expected


def test_rate3_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "w long, n long")
    assert df.select(clean.rate3(F.col("w"), F.col("n"))).first()[0] is None


def test_mean3_of_decimal_sum(spark):
    df = spark.createDataFrame([(Decimal("2.750000"), 2), (Decimal("1.0005"), 1)], "s decimal(28,6), n long")
    got = [r[0] for r in df.select(clean.mean3_of_decimal_sum(F.col("s"), F.col("n"))).collect()]
    assert got == [1.375, 1.001]


def test_kd_ratio(spark):
    df = spark.createDataFrame([(20, 10), (18, 0), (15, 11), (None, 3)], "k int, d int")
    got = [r[0] for r in df.select(clean.safe_kd_ratio(F.col("k"), F.col("d"))).collect()]
    assert got == [Decimal("2.0000000000000000"), None, Decimal("1.3636363636363636"), None]


def test_date_parts_iso_week_keeps_calendar_year(spark):
    df = spark.createDataFrame([(datetime.date(2021, 1, 1),), (datetime.date(2021, 1, 3),)], "d date")
    rows = df.select(clean.date_key("d").alias("k"), *clean.date_parts("d")).collect()
    assert [tuple(r) for r in rows] == [(20210101, 1, 1, 2021, 5, 53, False), (20210103, 3, 1, 2021, 7, 53, True)]


def test_means_of_any_sign_equal_decimal_rounding(spark):
    sums = [Decimal(x) for x in ("-0.5", "0.5", "-1.0005", "1.0005", "-0.0005", "-0.0004", "0", "-7", "10.000001")]
    rows = [(s, n) for s in sums for n in (1, 2, 3, 8)]
    df = spark.createDataFrame(rows, "s decimal(28,6), n long")
    got = [r[0] for r in df.select(clean.mean3_of_decimal_sum("s", "n")).collect()]
    assert got == [float((s / n).quantize(Decimal("0.001"), ROUND_HALF_UP)) for s, n in rows]
