"""Histories equal a plain batch-by-batch one; three CSV files alone give all reports."""

import datetime as dt
import os
import random

from benefactor.operators.import_table import IMPORT_TABLE_COLUMNS
from benefactor.plans.history import FIELDS, merge_history

START = dt.date(2025, 1, 6)
ROWS = "source_row long, patron_id string, last_name string, tags string, exported_at timestamp"


def export(spark, batches):
    """``batches``: {day: [(source_row, patron_id, last_name, tags)]}"""
    rows = [
        (*r, dt.datetime.combine(START + dt.timedelta(day), dt.time(9), dt.timezone.utc)) for day, some in batches.items() for r in some
    ]
    return spark.createDataFrame(rows, ROWS)


def history(df):
    assert len(df.columns) == 4 + len(FIELDS)
    day = lambda d: None if d is None else (d - START).days
    return sorted((r.patron_id, r.version, day(r.valid_from), day(r.valid_to), r.last_name) for r in df.collect())


def test_a_late_batch_opens_and_closes_versions(spark, scratch):
    first, last, late = [(1, "7", "Ash", None)], [(9, " 7 ", "Ash ", None)], [(5, "7", "Elm", None), (6, "7", "Oak", None)]
    assert history(merge_history(export(spark, {0: first, 14: last}), scratch)) == [("7", 1, 0, None, "Ash")]
    with_late = [("7", 1, 0, 7, "Ash"), ("7", 2, 7, 14, "Elm"), ("7", 3, 14, None, "Ash")]
    assert history(merge_history(export(spark, {7: late}), scratch)) == with_late
    assert history(merge_history(export(spark, {0: first, 7: late, 14: last}), scratch)) == with_late
    # A corrected batch that no longer has the ID.
    assert history(merge_history(export(spark, {7: [(5, "8", "Elm", None)]}), scratch)) == [("7", 1, 0, None, "Ash"), ("8", 1, 7, None, "Elm")]


def test_any_order_of_batches_gives_the_same_history(spark, scratch):
    rng = random.Random(2)
    batches = {
        day: [(100 * day + i, rng.choice(["1", "2", "3", "4", None]), rng.choice(["Ash", "Elm", None]), rng.choice(["a", "A"])) for i in range(4)]
        for day in range(9)
    }
    expected, current = {}, {}
    for day in range(9):
        seen = set()
        for _, patron, name, tags in batches[day]:
            if patron is None or patron in seen:
                continue
            seen.add(patron)
            versions = expected.setdefault(patron, [])
            if not versions or current[patron] != (name, tags):
                versions.append([day, None, name])
                current[patron] = name, tags
                if len(versions) > 1:
                    versions[-2][1] = day
    expected = sorted((p, i + 1, *v) for p, versions in expected.items() for i, v in enumerate(versions))
    order = list(batches)
    rng.shuffle(order)
    for days in (order[:3], order[3:4], order[2:7], order[7:]):
        found = merge_history(export(spark, {d: batches[d] for d in days}), scratch)
    assert history(found) == expected


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", "\r\n").replace("|", "\n"))
