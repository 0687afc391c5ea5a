"""Day by day, the incremental import equals a whole import over the rows exported so far."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from benefactor.operators.import_table import IMPORT_TABLE_COLUMNS
from benefactor.operators.tags import TagRenamer
from benefactor.plans.incremental import DailyImport, after_each_day, incremental_import
from benefactor.plans.onboarding import build_import_table, constituent_import_upsert, merge_batches

START = dt.datetime(2025, 1, 6, 9, tzinfo=dt.timezone.utc)
DAYS = 6
PEOPLE = "source_row long, patron_id string, last_name string, primary_email string, tags string, exported_at timestamp"
EMAILS = "source_row long, patron_id string, email string, exported_at timestamp"
GIFTS = "source_row long, patron_id string, donation_amount string, donation_date string, status string, exported_at timestamp"


def made_up_exports(spark, seed=5):
    """Made-up rows of a few IDs over some days, with repeats, missing IDs and late records."""
    rng = random.Random(seed)
    ids = ["1", " 2", "3 ", "4", "5", None]
    people, emails, gifts = [], [], []
    for day in range(DAYS):
        at = START + dt.timedelta(days=day)
        for i in range(3 if day != 2 else 0):
            people.append((10 * day + i, rng.choice(ids), rng.choice(["Ash", "Elm"]), rng.choice([None, "m@x.test", "zz"]), rng.choice(["a,b", None]), at))
        for i in range(4):
            emails.append((10 * day + i, rng.choice(ids), rng.choice("abcdmz") + "@x.test", at))
        for i in range(5):
            when = rng.choice(["2024-01-01", "2023-05-05", "unknown"])
            gifts.append((10 * day + i, rng.choice(ids), rng.choice(["5", "$7.50", None]), when, rng.choice(["Paid", "Refunded"]), at))
    gifts += gifts[:3]
    return spark.createDataFrame(people, PEOPLE), spark.createDataFrame(emails, EMAILS), spark.createDataFrame(gifts, GIFTS)


def renamer(spark, **names):
    return TagRenamer(spark.createDataFrame(list(names.items()), "name string, mapped_name string"))


def whole_import(tables, tag_names, folder):
    people, emails, gifts = tables
    rows = build_import_table(people, emails, gifts, tag_names, kept=merge_batches(people, folder).drop("batch"))
    return {r[0]: tuple(r) for r in rows.select(*IMPORT_TABLE_COLUMNS).collect()}


def expected_changes(tables, tag_names, scratch):
    """Compare the whole imports of each day and the day before; ``tag_names`` by day."""
    out, last = set(), {}
    for day in range(DAYS):
        upto = [t.where(F.col("exported_at") <= F.lit(START + dt.timedelta(days=day))) for t in tables]
        now = whole_import(upto, tag_names[day], f"{scratch}/whole-{day}")
        date = (START + dt.timedelta(days=day)).date()
        out |= {(date, "changed" if i in last else "new", *row) for i, row in now.items() if last.get(i) != row}
        last = now
    return out, last


def test_days_one_by_one_and_together_equal_whole_imports(spark, scratch):
    tables = [t.persist() for t in made_up_exports(spark)]
    names = renamer(spark, a="Alumni")
    expected, last = expected_changes(tables, [names] * DAYS, scratch)
    assert {action for _, action, *_ in expected} == {"new", "changed"}
    together, by_day = DailyImport(spark, f"{scratch}/together"), DailyImport(spark, f"{scratch}/by-day")
    together.take_in(*tables, names)
    for day in range(DAYS):
        at = F.lit(START + dt.timedelta(days=day))
        # The feed may hand over all rows or only those of the day.
        rows = [t.where(F.col("exported_at") == at if day % 2 else F.col("exported_at") <= at) for t in tables]
        by_day.take_in(*rows, names)
    for daily in (together, by_day):
        found = [tuple(r) for r in daily.changes().collect()]
        assert len(found) == len(set(found)) and set(found) == expected
        assert {r[0]: tuple(r) for r in daily.table().collect()} == last
    by_day.take_in(*tables, names)
    assert by_day.changes().count() == len(expected)


def test_a_new_tag_mapping_reaches_all_records_with_the_next_day(spark, scratch):
    tables = made_up_exports(spark, seed=8)
    old, new = renamer(spark, a="Alumni"), renamer(spark, a="Former pupils")
    expected, last = expected_changes(tables, [old] * 4 + [new] * 2, scratch)
    daily = DailyImport(spark, f"{scratch}/daily")
    daily.take_in(*[t.where(F.col("exported_at") < F.lit(START + dt.timedelta(days=4))) for t in tables], old)
    daily.take_in(*tables, new)
    assert {tuple(r) for r in daily.changes().collect()} == expected
    assert {r[0]: tuple(r) for r in daily.table().collect()} == last


def test_an_unfinished_step_is_ignored_and_run_again(spark, scratch, monkeypatch):
    tables, names = made_up_exports(spark), renamer(spark, a="Alumni")
    first = [t.where(F.col("exported_at") <= F.lit(START)) for t in tables]
    daily = DailyImport(spark, scratch)
    daily.take_in(*first, names)
    before = daily.changes().count()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("benefactor.plans.incremental.point_to", stop)
        with pytest.raises(KeyboardInterrupt):
            daily.take_in(*tables, names)
    assert daily.changes().count() == before
    daily.take_in(*tables, names)
    assert daily.changes().count() > before
    late = tables[2].limit(1).withColumn("exported_at", F.lit(START))
    with pytest.raises(ValueError, match="when these days were run"):
        daily.take_in(tables[0], tables[1], tables[2].unionByName(late), names)


def test_days_before_the_first_record_cost_no_rows_of_their_own(spark, scratch, monkeypatch):
    """Made-up gifts of forty days, the donor's record on the thirtieth."""
    days = [START + dt.timedelta(days=i) for i in range(40)]
    people = spark.createDataFrame([(1, "7", "Ash", None, None, days[29])], PEOPLE)
    emails = spark.createDataFrame([(1, "7", "b@x.test", days[3]), (2, "7", "a@x.test", days[35])], EMAILS)
    gifts = spark.createDataFrame([(i, "7", "2", f"2024-02-{i % 28 + 1:02}", "Paid", at) for i, at in enumerate(days)], GIFTS)
    worked_out = []

    def counted(known, tag_names):
        worked_out.append(known.count())
        return after_each_day(known, tag_names)

    monkeypatch.setattr("benefactor.plans.incremental.after_each_day", counted)
    daily = DailyImport(spark, scratch)
    daily.take_in(people, emails, gifts, renamer(spark, a="Alumni"))
    assert worked_out == [11]
    found = {r.run_date: (r.action, r.cb_lifetime_donation_amount, r.cb_email_1_standardized) for r in daily.changes().collect()}
    assert found == {
        at.date(): ("changed" if i > 29 else "new", f"${2 * (i + 1)}.00", "a@x.test" if i > 34 else "b@x.test")
        for i, at in enumerate(days)
        if i >= 29
    }


def test_the_last_change_of_each_record_equals_the_merged_import(spark, odd_dir):
    rows = incremental_import(spark, odd_dir).collect()
    last, actions = {}, {}
    for r in sorted(rows, key=lambda r: r.run_date):
        last[r.cb_constituent_id] = tuple(r)[2:]
        actions.setdefault(r.cb_constituent_id, []).append(r.action)
    assert all(a[0] == "new" and "new" not in a[1:] for a in actions.values())
    merged = {r[0]: tuple(r) for r in constituent_import_upsert(spark, odd_dir).collect()}
    assert last == merged
