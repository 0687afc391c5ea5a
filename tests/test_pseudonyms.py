"""Copied exports hold no original, keep what belongs together, and import like the originals."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from benefactor.functions.email import normalize_email
from benefactor.functions.text import clean_text
from benefactor.operators.tags import TagRenamer
from benefactor.plans import common
from benefactor.plans.onboarding import build_import_table
from benefactor.plans.pseudonyms import EXPORTS, FIRST_NAMES, LAST_NAMES, Pseudonyms, pseudonymized_exports

KEY = b"a key made up for this test"


def originals(spark, data_dir, name):
    rows = spark.read.parquet(f"{data_dir}/{name}.parquet").withColumnsRenamed({"primary_email": "email"})
    fields = [c for c in ("patron_id", "first_name", "last_name", "company", "email", "street") if c in rows.columns]
    valid = normalize_email("email").isNotNull() if "email" in fields else F.lit(None)
    return fields, rows.select("source_row", *[clean_text(c).alias(c) for c in fields], valid.alias("valid")).distinct().collect()


def test_substitutes(spark, odd_dir, scratch):
    result = pseudonymized_exports(spark, odd_dir, f"{scratch}/copy", KEY).collect()
    copies = {name: {} for name in EXPORTS}
    for r in result:
        assert copies[r.table_name].setdefault(r.source_row, r) == r
    pairs, total = {"patron_id": set(), "email": set()}, 0
    for name in EXPORTS:
        fields, rows = originals(spark, odd_dir, name)
        total += spark.read.parquet(f"{odd_dir}/{name}.parquet").count()
        assert {r.source_row for r in rows} == set(copies[name])
        for r in rows:
            new = copies[name][r.source_row]
            for f in fields:
                assert (r[f] is None) == (new[f] is None)
                if r[f] is not None:
                    assert r[f].lower() != new[f].lower()
                    if f in pairs:
                        pairs[f].add((r[f].lower() if f == "email" else r[f], new[f], f == "email" and r.valid))
    assert len(result) == total
    for found in pairs.values():
        before, after = {p[0] for p in found}, {p[1] for p in found}
        assert len(before) == len(after) == len(found) and not before & after
    valid = spark.createDataFrame([(p[1], p[2]) for p in pairs["email"]], "email string, valid boolean")
    assert valid.where(normalize_email("email").isNotNull() != F.col("valid")).count() == 0


def test_copies_import_like_the_originals(spark, sf0001, scratch):
    pseudonymized_exports(spark, sf0001, scratch + "/copy", KEY)
    names = TagRenamer(common.mapping_in_force(spark, sf0001))
    same = ["source_row", "cb_constituent_type", "cb_created_at", "cb_title", "cb_tags", "cb_background_information"]
    same += ["cb_lifetime_donation_amount", "cb_most_recent_donation_date", "cb_most_recent_donation_amount"]
    found = []
    for folder in (sf0001, scratch + "/copy"):
        table = build_import_table(common.constituents(spark, folder), common.emails(spark, folder), common.donations(spark, folder), names)
        found.append(table.orderBy("source_row").select(*same).collect())
    assert found[0] == found[1]
    before, after = (spark.read.parquet(f"{f}/donations.parquet").drop("patron_id") for f in (sf0001, scratch + "/copy"))
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_the_hash_is_an_hmac_and_its_key_is_in_no_plan(spark, capsys):
    people = spark.createDataFrame([(1, " 7 ")], "source_row long, patron_id string")
    copy = Pseudonyms(spark, KEY).replace(people)
    assert copy.first().patron_id == "X" + hmac.new(KEY, b"id\x017", hashlib.sha256).hexdigest()[:24].upper()
    copy.explain("extended")
    plan = capsys.readouterr().out + copy._jdf.queryExecution().toString()
    padded = bytes(b ^ 0x36 for b in KEY)
    for secret in (KEY, padded):
        assert secret.hex().upper() not in plan.upper() and str(list(secret))[1:-1] not in plan
    with pytest.raises(ValueError):
        Pseudonyms(spark, b"short")


def test_an_invented_name_is_never_the_original(spark):
    rows = [(i, "7", first.upper(), f" {last} ") for i, (first, last) in enumerate((f, l) for f in FIRST_NAMES for l in LAST_NAMES)]
    people = spark.createDataFrame(rows, "source_row long, patron_id string, first_name string, last_name string")
    for r in Pseudonyms(spark, KEY).replace(people).collect():
        assert r.first_name.upper() != rows[r.source_row][2] and r.last_name != rows[r.source_row][3].strip()
