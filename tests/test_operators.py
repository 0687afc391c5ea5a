"""DataFrame operators on hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from benefactor.operators import donations as don
from benefactor.operators import emails as em
from benefactor.operators.records import conform_columns, dedupe_keep_first, keep_first
from benefactor.operators.tags import TagRenamer, final_tag_lists, tag_counts, tag_pairs
from benefactor.plans import appeals
from benefactor.plans.records import orphan_child_rows
from benefactor.sources.storage import unsorted_parts
from benefactor.sources.tag_mapping import clean_feed_mapping, resolve_tag_mapping

DON_SCHEMA = "source_row long, patron_id string, donation_amount string, donation_date string, status string"


def test_latest_gift_tie_goes_to_first_row(spark):
    rows = [(1, "7", "$10.00", "2020-05-01", "Paid"), (2, "7", "$99.00", "2020-05-01", "Paid")]
    paid = don.filter_paid(spark.createDataFrame(rows, DON_SCHEMA))
    r = don.giving_rollup(paid).first()
    assert r["latest_amount"] == Decimal("10") and r["total"] == Decimal("109")


def test_total_and_latest_use_different_rows(spark):
    rows = [
        (1, "7", "$10.00", "2020-01-01", "Paid"),
        (2, "7", "$5.00", "unknown", " PAID "),
        (3, "7", "tbd", "2021-06-01", "paid"),
        (4, "7", "$1,000", "2022-01-01", "Refunded"),
        (5, "7", "$3", "2023-01-01", None),
    ]
    paid = don.filter_paid(spark.createDataFrame(rows, DON_SCHEMA))
    r = don.giving_rollup(paid).first()
    assert r["total"] == Decimal("15")
    assert r["latest_ts"] == dt.datetime(2021, 6, 1) and r["latest_amount"] is None


def test_filter_paid_without_status_keeps_all(spark):
    df = spark.createDataFrame([(1, "7", "1", "2020-01-01"), (2, None, "2", None)],
                               "source_row long, patron_id string, donation_amount string, donation_date string")
    assert don.filter_paid(df).count() == 2


def test_pick_emails_fallback_and_alphabetical(spark):
    cands = spark.createDataFrame(
        [(1, "9", "z@x.test"), (2, "9", "b@x.test"), (3, "9", "a@x.test"), (4, "9", "A@X.test"), (5, "8", "only@x.test")],
        "source_row long, patron_id string, email string",
    )
    top = em.first_candidates(em.filter_valid_emails(cands), 2)
    kept = spark.createDataFrame([("9", "broken"), ("8", "only@x.test"), ("7", None)], "patron_id string, primary_email string")
    e1, e2 = em.pick_emails(F.col("primary_email"), F.col("candidates"))
    out = {r["patron_id"]: (r["e1"], r["e2"]) for r in kept.join(top, "patron_id", "left").select("patron_id", e1.alias("e1"), e2.alias("e2")).collect()}
    assert out == {"9": ("a@x.test", "b@x.test"), "8": ("only@x.test", None), "7": (None, None)}


def test_conform_columns_tolerates_missing_optional_and_requires_key(spark):
    only_key = spark.createDataFrame([(1, " 007 ")], "source_row long, patron_id string")
    row = conform_columns(only_key).first()
    assert row["patron_id"] == "007" and row["tags"] is None and row["first_name"] is None
    with pytest.raises(ValueError, match="patron_id"):
        conform_columns(spark.createDataFrame([(1, "x")], "source_row long, first_name string"))


def test_keep_first_takes_whole_first_row_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [(3, "1", "late", "x"), (1, "1", None, "first"), (2, None, "n1", "a"), (5, None, "n2", "b"), (1, "1", None, "first")],
        "source_row long, patron_id string, first_name string, last_name string",
    )
    out = sorted(keep_first(df, "patron_id").collect(), key=lambda r: r["source_row"])
    assert [(r["patron_id"], r["source_row"], r["first_name"], r["last_name"]) for r in out] == [
        ("1", 1, None, "first"), (None, 2, "n1", "a")]


def _mapping(spark, rows):
    return spark.createDataFrame(rows, "name string, mapped_name string")


@pytest.mark.parametrize("max_inline", [1000, 0])
def test_tag_renaming_inline_and_joined_agree(spark, max_inline):
    constituents = spark.createDataFrame(
        [(1, "1", "z, b,, a, z"), (2, "2", None), (3, "1", "a"), (3, "1", "a"), (4, None, "b")],
        "source_row long, patron_id string, tags string",
    )
    renamer = TagRenamer(_mapping(spark, [("a", "X"), ("b", "X"), ("X", "Y")]), max_inline=max_inline)
    lists = {r["source_row"]: r["tags"] for r in final_tag_lists(constituents, renamer).collect()}
    assert lists == {1: ["z", "X"], 2: [], 3: ["X"], 4: ["X"]}
    assert final_tag_lists(constituents, renamer).count() == 5
    report = [tuple(r) for r in tag_counts(tag_pairs(constituents, renamer)).collect()]
    assert report == [("X", 1), ("z", 1)]


def test_feed_mapping_last_entry_wins_and_blanks_drop(spark):
    feed = spark.createDataFrame(
        [(1, "BUILDING", "Old"), (2, " BUILDING ", "Construction"), (3, "HOUSEHOLD", ""), (4, "N1", None),
         (5, "volunteer", "V"), (6, "Volunteer", "W"), (7, "", "X")],
        "feed_pos long, name string, mapped_name string",
    )
    m = {r["name"]: r["mapped_name"] for r in clean_feed_mapping(feed).collect()}
    assert m == {"BUILDING": "Construction", "volunteer": "V", "Volunteer": "W"}


SNAP = "snapshot_id long, taken_at timestamp, body string"
FEED = "feed_pos long, name string, mapped_name string"


@pytest.mark.parametrize(
    "latest_body, expected",
    [
        ('{"a": " A ", " a ": "B", "c": ""}', {"a": "B"}),
        ("{}", {}),
        ('{"a": "A", "b": ', {"f": "F"}),
        ('{"a": 5}', {"f": "F"}),
        ('["a"]', {"f": "F"}),
    ],
)
def test_resolve_mapping_prefers_latest_readable_snapshot(spark, scratch, latest_body, expected):
    snaps = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), '{"old": "O"}'), (2, dt.datetime(2024, 6, 1), latest_body)], SNAP)
    feed = spark.createDataFrame([(1, "f", "F")], FEED)
    got = {r["name"]: r["mapped_name"] for r in resolve_tag_mapping(snaps, feed, save_to=scratch + "/snap").collect()}
    assert got == expected


def test_feed_fallback_is_saved_as_newest_snapshot(spark, scratch):
    snaps = spark.createDataFrame([(3, dt.datetime(2024, 6, 1), "{broken")], SNAP)
    feed = spark.createDataFrame([(1, "f", "F"), (2, "g", " G ")], FEED)
    resolve_tag_mapping(snaps, feed, save_to=scratch + "/snap")
    saved = spark.read.parquet(scratch + "/snap/*").collect()
    assert len(saved) == 1 and saved[0]["snapshot_id"] == 4
    again = resolve_tag_mapping(snaps.unionByName(spark.createDataFrame(saved, SNAP)), spark.createDataFrame([], FEED))
    assert {r["name"]: r["mapped_name"] for r in again.collect()} == {"f": "F", "g": "G"}


def test_dedupe_keep_first_on_conformed(spark):
    df = spark.createDataFrame([(2, " 5 ", "B"), (1, "5", "A")], "source_row long, patron_id string, first_name string")
    r = dedupe_keep_first(conform_columns(df)).collect()
    assert len(r) == 1 and r[0]["first_name"] == "A"


def test_saved_mapping_outlives_a_feed_change_and_sources_may_be_missing(spark, scratch):
    from benefactor.plans.common import mapping_in_force

    feed = lambda name: spark.createDataFrame([(1, "old", name)], "feed_pos long, name string, mapped_name string")
    assert mapping_in_force(spark, f"{scratch}/nothing").count() == 0
    for name in ("first", "second"):
        feed(name).write.mode("overwrite").parquet(f"{scratch}/data/tag_mappings.parquet")
        assert [tuple(r) for r in mapping_in_force(spark, f"{scratch}/data").collect()] == [("old", "first")]


def test_parts_are_written_without_sorting(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "id % 2 = 0 as even")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with unsorted_parts(spark, 2):
        rows.coalesce(1).write.partitionBy("even").parquet(f"{scratch}/parts")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    counts = spark.read.parquet(f"{scratch}/parts").groupBy("even").count()
    assert set(map(tuple, counts.collect())) == {("true", 500), ("false", 500)}


def test_rows_of_one_id_are_not_sorted_to_find_orphans(spark, scratch):
    for table, ids in (("constituents", ["1"]), ("constituent_emails", ["1", "2", None]), ("donations", ["1"] * 50 + ["3"])):
        rows = spark.createDataFrame(list(enumerate(ids)), "source_row long, patron_id string")
        rows.write.parquet(f"{scratch}/{table}.parquet")
    orphans = orphan_child_rows(spark, scratch)
    assert sorted(r["source_row"] for r in orphans.collect()) == [1, 2, 50]
    assert "SortMergeJoin" not in orphans._jdf.queryExecution().toString()


def test_series_are_whole_however_many_tasks_find_them(spark, monkeypatch):
    monkeypatch.setattr(appeals, "TASK_GIFTS", 1)
    gifts = [(m, str(p), "$25", f"2023-{m:02d}-05", "paid") for p in range(20) for m in (1, 2, 3, 4, 6)]
    series = appeals.monthly_series(spark.createDataFrame(gifts, DON_SCHEMA), spark.createDataFrame([("7",), ("8",)], "patron_id string"))
    assert sorted((r["patron_id"], r["first_month"], r["months"]) for r in series.collect()) == [("7", "2023-01", 4), ("8", "2023-01", 4)]
    assert "100), REPARTITION" in series._jdf.queryExecution().toString()
