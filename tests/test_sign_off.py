"""Profiles, reconciliation and statements of made-up exports, with hand-written results."""

from decimal import Decimal

from pyspark.sql import functions as F

from benefactor.plans.sign_off import profile_columns, reconcile_donations, statement_lines

GIFTS = "source_row long, patron_id string, donation_amount string, donation_date string, campaign string, status string"


def people(spark, *ids):
    return spark.createDataFrame([(i, p) for i, p in enumerate(ids)], "source_row long, patron_id string")


def test_profile_of_ties_padding_and_an_empty_table(spark):
    # Made-up values: " N/A " is text, "N/A" is missing.
    rows = [(1, "b", " N/A "), (2, " b", "N/A"), (3, "a", None), (4, "a ", "x"), (5, None, "\t"), (6, "B", "x")]
    some = spark.createDataFrame(rows, "n long, one string, two string")
    found = profile_columns({"some": some, "none": some.limit(0)})
    assert {tuple(r) for r in found.collect()} == {
        ("some", "one", 6, 1, 2, 3, "a", 2), ("some", "two", 6, 3, 1, 2, "x", 2),
        ("none", "one", 0, 0, 0, 0, None, 0), ("none", "two", 0, 0, 0, 0, None, 0),
    }


def test_each_table_is_scanned_once(spark, sf0001):
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("constituents", "donations")}
    plan = profile_columns(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_every_gift_has_one_outcome(spark):
    gifts = [
        (1, "7", "$10.00", None, None, "Paid"), (1, "7", "$10.00", None, None, "Paid"), (2, " 7 ", "(5.00)", None, None, "PAID"),
        (3, None, "1", None, None, "paid"), (4, "9", "2", None, None, "paid"), (5, "7", "4", None, None, None), (6, "7", "-3", None, None, "paid"),
    ]
    found = reconcile_donations(spark.createDataFrame(gifts, GIFTS), people(spark, "7", "7", None))
    assert {tuple(r) for r in found.collect()} == {
        ("not_paid", 1, Decimal(4), 0, Decimal(0)), ("no_amount", 1, Decimal(0), 0, Decimal(0)), ("no_id", 1, Decimal(1), 0, Decimal(0)),
        ("unknown_id", 1, Decimal(2), 0, Decimal(0)), ("imported", 3, Decimal(17), 1, Decimal(10)),
    }
    nothing = reconcile_donations(spark.createDataFrame([], GIFTS), people(spark, "7"))
    assert nothing.count() == 5 and nothing.agg(F.sum("rows")).first()[0] == 0


def test_statements_of_an_id_with_most_gifts(spark):
    gifts = [(i, "1" if i % 5 < 3 else str(i % 40), f"{i % 7 - 1}.25", f"2024-{1 + i * 7 % 12:02d}-01", " a ", "Paid") for i in range(4000)]
    gifts += gifts[:50] + [(9000, "1", "5", "2023-12-31", None, "Paid"), (9001, "none", "5", "2024-01-01", None, "Paid")]
    table = spark.createDataFrame(gifts, GIFTS).repartition(7)
    found = statement_lines(table, people(spark, *map(str, range(40)))).collect()
    expected = []
    for patron in map(str, range(40)):
        total = Decimal(0)
        own = sorted((g[3], g[0], g[2]) for g in gifts[:4000] if g[1] == patron)
        for line, (day, _, amount) in enumerate(own, 1):
            total += Decimal(amount)
            expected.append((patron, line, day, "a", Decimal(amount), total))
    assert sorted((r[0], r[1], str(r[2]), *r[3:]) for r in found) == sorted(expected)
