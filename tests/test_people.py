"""People and households equal those of comparing every pair in plain Python."""

import datetime as dt
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from benefactor.operators.records import conform_columns, dedupe_keep_first
from benefactor.plans import people

PEOPLE = "source_row long, patron_id string, first_name string, last_name string, company string, primary_email string, tags string"


def groups(items, linked):
    """{item: smallest item reachable}"""
    group = {i: i for i in items}
    for a, b in combinations(items, 2):
        if linked(a, b) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return group


def made_up_people(count, rng):
    rows = []
    for i in range(count):
        first, last = rng.choice(["Ana", "ANA", " Bo  B", "Bo b", None]), rng.choice(["Ash", "ash ", "Elm", None])
        rows.append((i, f"{rng.randrange(1000):03d}", first, last, rng.choice([None, None, "Oak & Co"]), rng.choice([None, "x@a.test", "Y@a.test", f"{i % 9}@b.test"]), None))
    return rows


def test_merged_people_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = made_up_people(60, rng)
    ids = sorted({r[1] for r in rows})
    emails = [(i, rng.choice(ids), rng.choice(["x@a.test", "z@a.test", "not one", f"{i % 7}@b.test"])) for i in range(40)]
    gifts = [(i, rng.choice(ids + ["none"]), f"${i}.00", f"2020-01-{1 + i % 28:02d}", rng.choice(["Paid", "Void"])) for i in range(80)]
    found = people.merge_duplicates(
        spark.createDataFrame(rows, PEOPLE),
        spark.createDataFrame(emails, "source_row long, patron_id string, email string"),
        spark.createDataFrame(gifts, "source_row long, patron_id string, donation_amount string, donation_date string, status string"),
    ).collect()

    kept = {}
    for r in rows:
        kept.setdefault(r[1], r)
    fold = lambda r: tuple(re.sub(r"\s+", " ", v.strip()).lower() if v else None for v in r[2:4])
    addresses = {i: {r[5].lower()} if r[5] else set() for i, r in kept.items()}
    for _, i, email in emails:
        addresses[i] |= {email} if "@" in email else set()
    same = lambda a, b: None not in fold(kept[a]) and fold(kept[a]) == fold(kept[b]) and addresses[a] & addresses[b]
    group = groups(ids, same)
    assert len(set(group.values())) < len(ids)
    expected = []
    for person in sorted(set(group.values())):
        own = [i for i in ids if group[i] == person]
        paid = [g for g in gifts if g[1] in own and g[4] == "Paid"]
        value = lambda k: next((kept[i][k].strip() for i in own if kept[i][k]), None)
        expected.append((
            person, own, value(2), value(3), value(4), sorted(set().union(*(addresses[i] for i in own))),
            sum(g[0] for g in paid) if paid else None, max((dt.datetime.fromisoformat(g[3]) for g in paid), default=None),
        ))
    assert sorted((r.patron_id, r.merged_ids, r.first_name, r.last_name, r.company, r.emails, r.total, r.latest_ts) for r in found) == expected


def test_every_kept_id_is_merged_once(spark, odd_dir):
    merged = people.merge_duplicate_constituents(spark, odd_dir)
    ids = merged.select(F.explode("merged_ids").alias("i")).collect()
    kept = dedupe_keep_first(conform_columns(spark.read.parquet(f"{odd_dir}/constituents.parquet")))
    assert sorted(r.i for r in ids) == sorted(r.patron_id for r in kept.collect() if r.patron_id is not None)


def test_households_and_letters(spark, tmp_path):
    rows = [
        (1, "1", "Ana", "Ash", None, None, None), (2, "2", "Bo", "Ash", None, None, "a"), (3, "3", "Cy", "Elm", None, None, None),
        (4, "4", "Di", "Ash", None, None, None), (5, "5", None, None, "Oak & Co", None, None), (6, "6", "Ed", "Fir", None, None, None),
        (7, "7", "Flo", None, None, None, "b, DO NOT MAIL"), (8, "8", "Gil", "Yew", None, None, None), (9, "2", "Bo", "Ash", None, None, "Do Not Mail"),
    ]
    addresses = [
        (1, "1", "1 Hazel Street", "York", "00154"), (2, "2", "1, HAZEL St.", "york ", "00154"), (3, "3", "1 hazel st", "York", "00154"),
        (4, " 4", "1 Hazel St", "York", "10054"), (5, "5", "1 Hazel St", "York", "00154"), (6, "6", "9 Oak Rd", "Hull", None),
        (7, "7", "9 Old Streetway", "Hull", "1"), (8, "8", "1 Hazel St", "York", "00154"), (9, "8", "...", "York", "00154"), (10, "4", "1 Hazel St", "York", "10054"),
    ]
    tables = {
        "constituents": spark.createDataFrame(rows, PEOPLE),
        "constituent_addresses": spark.createDataFrame(addresses, "source_row long, patron_id string, street string, city string, postcode string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    members = people.household_clusters(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, members)) == [(i, "1", 4) for i in "1234"]
    letters = people.household_mailing_list(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, letters)) == [
        ("1", ["1", "3", "4"], ["Ana Ash", "Cy Elm", "Di Ash"], "1 Hazel Street", "York", "00154"),
        ("6", ["6"], ["Ed Fir"], "9 Oak Rd", "Hull", None),
    ]


def test_no_one_gets_two_letters(spark, odd_dir):
    letters = people.household_mailing_list(spark, odd_dir).collect()
    ids = [i for r in letters for i in r.patron_ids]
    assert len(ids) == len(set(ids)) > 50 and all(len(r.names) == len(r.patron_ids) for r in letters)
