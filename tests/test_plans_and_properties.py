"""Plan shapes and properties of the import table and batch merges."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from benefactor.functions.text import clean_text
from benefactor.plans import giving, onboarding, tags
from benefactor.sources.storage import current_version, point_to


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_import_plan_stays_in_the_jvm(spark, sf0001):
    plan = plan_text(onboarding.constituent_import(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = giving.yearly_paid_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "payment_method" not in plan and "exported_at" not in plan


def test_rankings_limit_rows_before_the_shuffle(spark, sf0001):
    df = giving.top_donors_per_year(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_unpartitioned_window_in_rolling_months(spark, sf0001):
    plan = plan_text(giving.monthly_paid_rolling(spark, sf0001))
    assert "SinglePartition" not in plan or "Window" not in plan


def test_import_ids_unique_and_email_laws(spark, sf001):
    t = onboarding.constituent_import(spark, sf001).cache()
    assert t.count() == t.select("cb_constituent_id").distinct().count()
    e1, e2 = F.col("cb_email_1_standardized"), F.col("cb_email_2_standardized")
    assert t.where((e2 != "") & ((e1 == "") | (e1 == e2))).count() == 0
    assert t.where(~F.col("cb_title").isin("Mr.", "Mrs.", "Ms.", "Dr.", "")).count() == 0
    t.unpersist()


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = sorted(tuple(r) for r in tags.tag_report(spark, sf0001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in tags.tag_report(spark, sf0001).collect())
        totals3 = sorted(tuple(r) for r in giving.lifetime_total(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
    assert totals3 == sorted(tuple(r) for r in giving.lifetime_total(spark, sf0001).collect())


def test_tag_report_is_ordered(spark, sf0001):
    rows = [tuple(r) for r in tags.tag_report(spark, sf0001).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_qa_report_in_rule_then_row_order(spark, sf0001):
    rows = onboarding.qa_report(spark, sf0001).collect()
    assert rows and {r["issue_code"] for r in rows} == {"MISSING_CREATED_AT"}


def test_batch_merge_resumes_and_is_idempotent(spark, sf0001, scratch):
    c = spark.read.parquet(f"{sf0001}/constituents.parquet")
    state = os.path.join(scratch, "merge")
    # Stop after the first batch: merge a copy holding only the initial export.
    first_day = c.agg(F.min("exported_at")).first()[0].date()
    onboarding.merge_batches(c.where(F.to_date("exported_at") <= F.lit(first_day)), state)
    resumed = onboarding.merge_batches(c, state)
    fresh = onboarding.merge_batches(c, os.path.join(scratch, "fresh"))
    again = onboarding.merge_batches(c, os.path.join(scratch, "fresh"))
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
    assert resumed.count() == resumed.select("patron_id").distinct().count()


def test_batch_merge_matches_sequential_merge(spark, odd_dir, scratch):
    c = spark.read.parquet(f"{odd_dir}/constituents.parquet")
    epoch = datetime.date(1970, 1, 1)
    merged = onboarding.merge_batches(c, os.path.join(scratch, "odd-merge"))
    rows = [
        (r["source_row"], r["key"], epoch + datetime.timedelta(days=r["micros"] // 86_400_000_000))
        for r in c.select(
            "source_row",
            clean_text(F.col("patron_id").cast("string")).alias("key"),
            F.unix_micros("exported_at").alias("micros"),
        ).collect()
    ]
    # Merge batch by batch in date order: within a batch the first row per
    # key, and a later batch replaces the whole record.
    target = {}
    for day in sorted({r[2] for r in rows}):
        firsts = {}
        for row, key, batch in sorted(r for r in rows if r[2] == day):
            firsts.setdefault(key, (row, batch))
        target.update(firsts)
    got = {r["patron_id"]: (r["source_row"], r["batch"]) for r in merged.collect()}
    assert got == target
    assert len(target) < len(rows)


def test_upsert_changes_are_the_differing_columns(spark, sf0001):
    changes = onboarding.import_changes(spark, sf0001).collect()
    base = {r["cb_constituent_id"]: r for r in onboarding.constituent_import(spark, sf0001).collect()}
    merged = {r["cb_constituent_id"]: r for r in onboarding.constituent_import_upsert(spark, sf0001).collect()}
    assert set(base) == set(merged)
    expected = {}
    for k in base:
        diff_cols = [c for c in onboarding.IMPORT_TABLE_COLUMNS if base[k][c] != merged[k][c]]
        if diff_cols:
            expected[k] = diff_cols
    assert {r["cb_constituent_id"]: list(r["changed"]) for r in changes} == expected
    assert expected


def test_full_run_counts_match_outputs(spark, sf0001, scratch):
    out = os.path.join(scratch, "run")
    counts = {r["output"]: r["rows"] for r in onboarding.full_import_run(spark, sf0001, out).collect()}
    assert counts["constituents"] == onboarding.constituent_import(spark, sf0001).count()
    assert counts["qa"] == onboarding.qa_report(spark, sf0001).count()
    assert counts["tags"] == tags.tag_report(spark, sf0001).count()
    # A rerun replaces every output completely.
    again = {r["output"]: r["rows"] for r in onboarding.full_import_run(spark, sf0001, out).collect()}
    assert again == counts
    current = current_version(spark, out)
    back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(current + "/constituents")
    assert back.count() == counts["constituents"]
    assert back.columns[:2] == ["CB Constituent ID", "CB Constituent Type"]


def test_campaign_first_gifts_on_made_up_gifts(spark, scratch):
    rows = [
        # a: first gift on Feb 29; a gift exactly one year later (Feb 28) counts.
        (1, "a", "$10.00", "2020-02-29", "Spring", "Paid"),
        (2, "a", "$5.00", "2021-02-28", "Gala", "paid"),
        # b: a re-delivered copy of the first row is not a second gift; too-late gift.
        (3, "b", "$7.00", "2019-05-01", None, " PAID "),
        (3, "b", "$7.00", "2019-05-01", None, " PAID "),
        (4, "b", "$7.00", "2020-05-02", "Gala", "Paid"),
        # c: two gifts at the same moment: the smaller source_row is first, the other is a second gift.
        (6, "c", "$1.00", "2022-01-01T09:00:00", "Gala", "Paid"),
        (5, "c", "$1.00", "2022-01-01 09:00:00", "Spring", "Paid"),
        # d: undated and refunded gifts are ignored; the first dated paid gift counts.
        (7, "d", "$3.00", "not a date", "Spring", "Paid"),
        (8, "d", "$3.00", "2023-03-03", "Spring", "Refunded"),
        (9, "d", "tbd", "2023-04-04", "  Gala ", "Paid"),
        (10, None, "$2.00", "2023-04-04", "Gala", "Paid"),
    ]
    folder = os.path.join(scratch, "gifts")
    spark.createDataFrame(
        rows, "source_row long, patron_id string, donation_amount string, donation_date string, campaign string, status string"
    ).write.parquet(f"{folder}/donations.parquet")
    got = {r["campaign"]: tuple(r)[1:] for r in giving.campaign_first_gifts(spark, folder).collect()}
    assert got == {"Spring": (2, 2, 1.0), "Gala": (1, 0, 0.0), None: (1, 0, 0.0)}


def test_donor_flow_balances_from_year_to_year(spark, sf001):
    flow = {r["year"]: r for r in giving.donor_upgrade_downgrade(spark, sf001).collect()}
    givers = {y: r["new"] + r["reactivated"] + r["upgraded"] + r["unchanged"] + r["downgraded"] for y, r in flow.items()}
    years = sorted(flow)
    assert flow[years[0]]["lapsed"] == 0 and flow[years[0]]["new"] == givers[years[0]]
    for y in years[1:]:
        retained = flow[y]["upgraded"] + flow[y]["unchanged"] + flow[y]["downgraded"]
        assert givers[y - 1] == retained + flow[y]["lapsed"]


def test_merge_takes_rows_of_a_day_that_come_later_and_empty_exports(spark, sf0001, scratch):
    c = spark.read.parquet(f"{sf0001}/constituents.parquet")
    state = os.path.join(scratch, "late-rows")
    assert onboarding.merge_batches(c.limit(0), state).count() == 0
    onboarding.merge_batches(c.where("source_row % 2 = 0"), state)
    late = onboarding.merge_batches(c, state)
    whole = onboarding.merge_batches(c, os.path.join(scratch, "whole"))
    assert late.exceptAll(whole).count() == 0 and whole.exceptAll(late).count() == 0


def test_merge_takes_a_corrected_day_with_as_many_or_fewer_rows(spark, sf0001, scratch):
    c = spark.read.parquet(f"{sf0001}/constituents.parquet")
    state = os.path.join(scratch, "corrected")
    onboarding.merge_batches(c, state)
    renamed = c.withColumn("first_name", F.lit("Corrected"))
    first_day = c.agg(F.min("exported_at")).first()[0].date()
    fewer = renamed.where((F.col("source_row") % 3 > 0) | (F.to_date("exported_at") > F.lit(first_day)))
    exports = {"renamed": renamed, "fewer": fewer, "first": c}
    for name, export in exports.items():
        merged = onboarding.merge_batches(export, state)
        fresh = onboarding.merge_batches(export, os.path.join(scratch, name))
        assert merged.exceptAll(fresh).count() == 0 and fresh.exceptAll(merged).count() == 0


def test_estimates_stay_within_five_percent(spark, sf001):
    exact = tags.tag_report(spark, sf001).join(tags.approx_tag_counts(spark, sf001), "cb_tag_name")
    assert exact.count() > 0
    assert exact.where("abs(approx_count - cb_tag_count) > 0.05 * cb_tag_count").count() == 0


def test_a_stopped_run_leaves_the_last_complete_one_current(spark, sf0001, scratch, monkeypatch):
    onboarding.full_import_run(spark, sf0001, scratch)
    complete = current_version(spark, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(onboarding, "tag_counts", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        onboarding.full_import_run(spark, sf0001, scratch)
    assert current_version(spark, scratch) == complete
    assert sorted(os.listdir(complete)) == ["constituents", "qa", "tags"]
    point_to(spark, scratch, "another")
    assert current_version(spark, scratch) == f"{scratch}/another"


def test_quarantined_gifts_are_written_apart(spark, odd_dir, scratch):
    found = giving.donation_quarantine(spark, odd_dir, f"{scratch}/gifts")
    total = spark.read.parquet(f"{odd_dir}/donations.parquet").count()
    usable = spark.read.parquet(f"{scratch}/gifts/quarantined=false")
    assert 0 < found.count() == total - usable.count()
    assert usable.where((F.size("reasons") > 0) | F.col("patron_id").isNull()).count() == 0
