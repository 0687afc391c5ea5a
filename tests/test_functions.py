"""Column functions on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from benefactor.functions import (
    clean_text,
    concat_tags,
    dedupe_tags,
    format_currency,
    format_timestamp,
    map_tags_with,
    normalize_email,
    normalize_salutation,
    parse_amount,
    parse_created_date,
    parse_donation_time,
    split_tags,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_clean_text_trims_unicode_space_and_na_tokens(spark):
    values = [" a ", "\ta\n", " a　", "N/A", " N/A ", "None", "", "   ", None, "a  b", "\x1ca\x1f", "NULL "]
    assert one_col(spark, values, clean_text) == ["a", "a", "a", None, "N/A", None, None, None, None, "a  b", "a", "NULL"]


def test_clean_text_outputs_have_no_edge_space(spark):
    values = ["  x ", " y", "z\u0085"]
    out = one_col(spark, values, clean_text)
    assert out == ["x", "y", "z"]


def test_normalize_email_shape_only(spark):
    values = [" A+b@Example.COM ", "a@example", "a b@example.com", "a@@b.test", "a at b.test", "a@", "x@mailbox.tset", "é@x.test", None]
    assert one_col(spark, values, normalize_email) == ["a+b@example.com", None, None, None, None, None, "x@mailbox.tset", None, None]


def test_normalize_salutation(spark):
    values = ["M.r.", "Miss", "Mr .", "DR.", " ms ", "Mrs.", "Mr. and Mrs.", "Rev", None, "N/A", "mR"]
    assert one_col(spark, values, normalize_salutation) == ["Mr.", None, None, "Dr.", "Ms.", "Mrs.", None, None, None, None, "Mr."]


def test_parse_created_date_forms(spark):
    values = [
        "Jan 9, 2020", "January 9, 2020", "01/09/2020", "1/9/2020 9:30", "2020-01-09", "2020-01-09 10:11:12",
        "13/02/2020", "02/30/2020", "02/09/2019 9:30", "unknown", "0000-00-00", "Sept 9, 2020", " Mar 23, 2017 ", None,
    ]
    d = dt.date
    assert one_col(spark, values, parse_created_date) == [
        d(2020, 1, 9), d(2020, 1, 9), d(2020, 1, 9), d(2020, 1, 9), d(2020, 1, 9), d(2020, 1, 9),
        d(2020, 2, 13), None, d(2019, 2, 9), None, None, None, d(2017, 3, 23), None,
    ]


def test_parse_donation_time_forms(spark):
    values = ["2019-03-02", "2019-03-02 10:11:12", "2019-03-02T10:11:12", "03/02/2019", "3/2/2019", " 2019-03-02 ",
              "2021-02-30", "2019-13-01", "Q3 2020", "2019-03-02 24:00:00", None]
    t = dt.datetime
    assert one_col(spark, values, parse_donation_time) == [
        t(2019, 3, 2), t(2019, 3, 2, 10, 11, 12), t(2019, 3, 2, 10, 11, 12), t(2019, 3, 2), t(2019, 3, 2),
        t(2019, 3, 2), None, None, None, None, None,
    ]


def test_format_timestamp(spark):
    assert one_col(spark, ["2019-03-02", "2019-03-02T01:02:03", None], lambda c: format_timestamp(parse_donation_time(c))) == [
        "2019-03-02 00:00:00", "2019-03-02 01:02:03", None,
    ]


def test_parse_amount(spark):
    values = ["$1,250.00", "250", " $250.00 ", "-$50.00", "$-50.00", "(50.00)", "1.25e3", "$1,250.5", "0", "$0.00",
              "tbd", "$", "USD 50", "1.000,00", "--", ".5", "5.", None]
    out = one_col(spark, values, parse_amount)
    expected = ["1250", "250", "250", "-50", "-50", None, "1250", "1250.5", "0", "0", None, None, None, "1", None, "0.5", "5", None]
    assert [None if x is None else Decimal(x) for x in expected] == out


def test_format_currency_rounds_half_away_from_zero(spark):
    values = ["-$1,234.5", "0", "1e3", "(50)", "$", "2.675", "-0.125", "-0.001", "1234567.125"]
    out = one_col(spark, values, lambda c: format_currency(parse_amount(c)))
    assert out == ["$-1,234.50", "$0.00", "$1,000.00", None, None, "$2.68", "$-0.13", "$0.00", "$1,234,567.13"]


def test_split_map_dedupe_concat(spark):
    df = spark.createDataFrame([(1, "z, b,, a, z"), (2, None), (3, " N/A "), (4, "N/A"), (5, " Volunteer,, Staff ,Volunteer")], "i int, t string")
    mapping = F.create_map(F.lit("a"), F.lit("X"), F.lit("b"), F.lit("X"), F.lit("X"), F.lit("Y"))
    rows = df.select(
        "i",
        split_tags(F.col("t")).alias("split"),
        concat_tags(dedupe_tags(map_tags_with(split_tags(F.col("t")), mapping))).alias("text"),
    ).orderBy("i").collect()
    assert [r["split"] for r in rows] == [["z", "b", "a", "z"], [], ["N/A"], [], ["Volunteer", "Staff", "Volunteer"]]
    # One hop only: X is not renamed again; two tags mapped to X collapse into the earlier position.
    assert [r["text"] for r in rows] == ["z, X", None, "N/A", None, "Volunteer, Staff"]


def test_split_tags_of_cleaned_text_keeps_na_like_value(spark):
    df = spark.createDataFrame([("N/A",)], "t string")
    assert df.select(split_tags(F.col("t"), already_clean=True).alias("s")).first()["s"] == ["N/A"]


@pytest.mark.parametrize("fn", [clean_text, normalize_email, normalize_salutation])
def test_idempotent_on_plain_values(spark, fn):
    values = [" Mr ", "a@b.test", "x", None, "  DR. "]
    once = one_col(spark, values, fn)
    twice = one_col(spark, once, fn)
    assert once == twice
