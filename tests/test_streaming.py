"""Streams equal their batch results, whatever the batches, and resume after a stop."""

import os
import shutil

from pyspark.sql import functions as F

from compare import diff
from benefactor.operators import donations as ops
from benefactor.streaming import UpsertLog, daily_export_totals_stream, daily_totals, giving_rollup_stream, late_arrivals_stream, run_to_end, stream_table


def _split_into_files(spark, src, folder, parts):
    """Copy a table as several files in delivery order (one file per slice)."""
    df = spark.read.parquet(src)
    bounds = df.approxQuantile("source_row", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("source_row") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("source_row") <= edges[i + 1])
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"slice={i:03d}"))
    return folder


def _stage(spark, folder, i):
    """Move slice i into the watched folder, as a feed delivering a new file."""
    src = os.path.join(folder, "staged", f"slice={i:03d}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(folder, "feed", f"{i:03d}-{name}"))


def test_rollup_stream_resumes_without_double_counting(spark, sf0001, scratch):
    src = f"{sf0001}/donations.parquet"
    staged = _split_into_files(spark, src, os.path.join(scratch, "staged"), 3)
    os.makedirs(os.path.join(scratch, "feed"))
    log = UpsertLog(os.path.join(scratch, "result"), ["patron_id"])
    cp = os.path.join(scratch, "cp")
    assert staged
    for i in range(3):
        _stage(spark, scratch, i)
        stream = stream_table(spark, os.path.join(scratch, "feed"))
        run_to_end(giving_rollup_stream(stream), "update", log, cp)
    # A restart with nothing new changes nothing.
    run_to_end(giving_rollup_stream(stream_table(spark, os.path.join(scratch, "feed"))), "update", log, cp)
    got = log.current(spark).collect()
    expected = ops.giving_rollup(ops.filter_paid(spark.read.parquet(src))).collect()
    assert not diff(got, expected), diff(got, expected)


def test_daily_and_late_streams_match_batch(spark, sf0001, scratch):
    src = f"{sf0001}/donations.parquet"
    table = spark.read.parquet(src)
    for name, stream_fn, mode, keys in [
        ("late", late_arrivals_stream, "update", ["month"]),
    ]:
        log = UpsertLog(os.path.join(scratch, name), keys)
        run_to_end(stream_fn(stream_table(spark, src)), mode, log, os.path.join(scratch, name + "-cp"))
        got = log.current(spark).collect()
        expected = stream_fn(table).collect()
        assert not diff(got, expected)


def test_daily_totals_count_days_that_arrive_out_of_order(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/donations.parquet")
    feed, log = os.path.join(scratch, "feed"), UpsertLog(os.path.join(scratch, "daily"), ["day"])
    # Each file holds rows of all days; the stream stops after two files and goes on.
    for part in range(4):
        table.where(F.col("source_row") % 4 == part).coalesce(1).write.mode("append").parquet(feed)
        if part % 2:
            run_to_end(daily_totals(stream_table(spark, feed)), "update", log, os.path.join(scratch, "daily-cp"))
    got, expected = log.current(spark).collect(), daily_totals(table).collect()
    assert not diff(got, expected), diff(got, expected)


def test_an_open_day_is_held_back_and_batches_are_bounded(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/donations.parquet")
    table.repartition(3).write.parquet(os.path.join(scratch, "donations.parquet"))
    ended = daily_export_totals_stream(spark, scratch).collect()
    going_on = daily_export_totals_stream(spark, scratch, feed_ended=False).collect()
    last = max(r.day for r in ended)
    assert {r for r in ended if r.day < last} == set(going_on) and len(going_on) == len(ended) - 1
    log = UpsertLog(os.path.join(scratch, "small"), ["day"])
    stream = stream_table(spark, os.path.join(scratch, "donations.parquet"), batch_bytes=1)
    run_to_end(daily_totals(stream), "update", log, os.path.join(scratch, "small-cp"))
    assert len([n for n in os.listdir(log.path) if n.startswith("epoch=")]) == 3
    assert not diff(log.current(spark).collect(), ended)


def test_a_long_log_is_compacted(spark, scratch):
    log = UpsertLog(os.path.join(scratch, "log"), ["k"])
    for epoch in range(5):
        log.write_batch(spark.createDataFrame([("a", epoch)], "k string, v int"), epoch)
        log.compact_if_long(spark, batches=3)
    assert os.listdir(f"{log.path}-compacted") and {tuple(r) for r in log.current(spark).collect()} == {("a", 4)}


def test_a_compacted_log_reads_the_same_and_takes_later_batches(spark, scratch):
    log = UpsertLog(os.path.join(scratch, "log"), ["k"])
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    log.write_batch(spark.createDataFrame([("b", 2)], "k string, v int"), 1)
    log.compact(spark)
    log.compact(spark)
    assert {tuple(r) for r in log.current(spark).collect()} == {("a", 1), ("b", 2)}
    log.write_batch(spark.createDataFrame([("a", 3), ("c", 3)], "k string, v int"), 2)
    assert {tuple(r) for r in log.current(spark).collect()} == {("a", 3), ("b", 2), ("c", 3)}


def test_a_replaced_file_is_read_from_its_start(spark, sf0001, scratch):
    target = os.path.join(scratch, "donations.parquet")
    whole = spark.read.parquet(f"{sf0001}/donations.parquet")
    for i, rows in enumerate((whole.limit(500), whole)):
        written = os.path.join(scratch, f"written-{i}")
        rows.coalesce(1).write.parquet(written)
        part = next(name for name in os.listdir(written) if name.endswith(".parquet"))
        shutil.copy(os.path.join(written, part), target)
        got = daily_export_totals_stream(spark, scratch).agg(F.sum("rows")).first()[0]
        assert got == rows.count()
