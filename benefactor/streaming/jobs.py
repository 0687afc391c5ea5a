"""Streaming jobs over the donation and constituent exports.

* ``donation_rollup_stream``: each ID's lifetime total and latest gift,
  maintained with a streaming aggregation in update mode.
* ``daily_export_totals_stream``: rows and paid totals per delivery day,
  maintained with a streaming aggregation in update mode.
* ``late_donation_arrivals``: rows delivered more than 30 days after the
  gift, per delivery month.
* ``tag_report_stream``: distinct constituents per final tag, with the
  (ID, tag) pairs deduplicated in streaming state.

Rows are read in delivery (file) order; results do not depend on batch
boundaries.  The ``(spark, data_dir)`` entry points run a stream to the end
of the available input (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.dates import ntz_epoch_seconds, utc_date
from benefactor.functions.money import TOTAL_TYPE
from benefactor.functions.tags import split_tags
from benefactor.functions.text import clean_text
from benefactor.operators import donations as ops
from benefactor.operators.tags import TagRenamer
from benefactor.plans import common
from benefactor.sources.storage import inputs_key, is_folder, work_dir
from benefactor.sources.tables import table_path
from benefactor.streaming.upsert_log import UpsertLog

LATE_AFTER_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


BATCH_BYTES = 16 << 30


def stream_table(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one table, oldest file first, at most ``batch_bytes`` at once.

    ``path`` is a folder holding only that table, or one ``<name>.parquet``
    file (its folder is watched for that file name).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if path.rstrip("/").endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(result: DataFrame, mode: str, log: UpsertLog, checkpoint: str) -> None:
    """Run a streaming result until the available input is processed.

    The log is compacted when it has grown by many batches, so reading it stays cheap.
    """
    query = (
        result.writeStream.outputMode(mode)
        .foreachBatch(lambda df, epoch: log.write_batch(df, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log.compact_if_long(result.sparkSession)


# -- stream definitions -----------------------------------------------------------

def giving_rollup_stream(donations: DataFrame) -> DataFrame:
    """Per-ID running total and latest gift (streaming aggregation, update mode)."""
    return ops.giving_rollup(ops.filter_paid(donations))


def _daily_columns(donations: DataFrame) -> DataFrame:
    paid = ops.is_paid() if "status" in donations.columns else F.lit(True)
    amount = ops.parsed_donations(donations, "exported_at", paid.alias("paid"))
    return amount


def daily_totals(donations: DataFrame) -> DataFrame:
    """Rows and paid totals per UTC delivery day, of a table or a stream.

    As a stream it keeps one row of state per day and no watermark: files may hold
    older days than files read before them, and every row counts.
    """
    rows = _daily_columns(donations)
    return rows.groupBy(utc_date("exported_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("paid"), 1)).alias("paid_rows"),
        F.sum(F.when(F.col("paid"), F.col("amount"))).cast(TOTAL_TYPE).alias("paid_amount"),
    )


def closed_days(totals: DataFrame) -> DataFrame:
    """The days that are over: the feed delivers in order of time, and a later day has begun."""
    last = totals.agg(F.max("day")).first()[0]
    return totals.where(F.col("day") < F.lit(last)) if last is not None else totals


def late_arrivals_stream(donations: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Late rows and largest delay (whole days) per UTC delivery month."""
    p = ops.parsed_donations(donations, "exported_at").where(F.col("ts").isNotNull())
    delay_micros = F.unix_micros("exported_at") - ntz_epoch_seconds("ts") * F.lit(1_000_000)
    late = p.select(
        F.date_format(utc_date("exported_at"), "yyyy-MM").alias("month"),
        delay_micros.alias("delay"),
    ).where(F.col("delay") > F.lit(late_after_days * _MICROS_PER_DAY))
    return late.groupBy("month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.floor(F.col("delay") / F.lit(_MICROS_PER_DAY))).cast("long").alias("max_delay_days"),
    )


def tag_counts_stream(constituents: DataFrame, renamer: TagRenamer) -> DataFrame:
    """Distinct IDs per final tag; (ID, tag) pairs are deduplicated in state."""
    raw = constituents.select(
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        F.explode(split_tags(F.col("tags"))).alias("tag"),
    ).where(F.col("patron_id").isNotNull())
    pairs = renamer.map_pairs(raw, "tag").where(F.col("tag") != "").dropDuplicates(["patron_id", "tag"])
    return pairs.groupBy(F.col("tag").alias("cb_tag_name")).agg(F.count(F.lit(1)).alias("cb_tag_count"))


# -- (spark, data_dir) entry points ------------------------------------------------

def _state(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Checkpoint and result folders of a job over one table.

    A table that is a single file gets new state when the file is replaced, so
    the new one is read from its start; a folder keeps its state as files arrive.
    """
    root = work_dir(spark, job, *inputs_key(spark, source))
    return f"{root}/checkpoint", f"{root}/result"


def donation_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime total and latest gift per ID, maintained as donations stream in."""
    source = table_path(data_dir, "donations")
    checkpoint, result = _state(spark, "donation_rollup_stream", source)
    log = UpsertLog(result, ["patron_id"])
    run_to_end(giving_rollup_stream(stream_table(spark, source)), "update", log, checkpoint)
    out = log.current(spark)
    if out is None:
        return ops.giving_rollup(ops.filter_paid(spark.read.parquet(source))).limit(0)
    return out


def daily_export_totals_stream(spark: SparkSession, data_dir: str, feed_ended: bool = True) -> DataFrame:
    """Rows and paid totals per delivery day, of all donations that have streamed in.

    While the feed goes on (``feed_ended`` false), the day it is in is held back, as more of
    its rows can arrive.  Rows that come late all the same still count for their day.
    """
    source = table_path(data_dir, "donations")
    checkpoint, result = _state(spark, "daily_export_totals_stream", source)
    log = UpsertLog(result, ["day"])
    run_to_end(daily_totals(stream_table(spark, source)), "update", log, checkpoint)
    out = log.current(spark)
    out = daily_totals(spark.read.parquet(source)) if out is None else out
    return out if feed_ended else closed_days(out)


def late_donation_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than 30 days after the gift, per delivery month."""
    source = table_path(data_dir, "donations")
    checkpoint, result = _state(spark, "late_donation_arrivals", source)
    log = UpsertLog(result, ["month"])
    run_to_end(late_arrivals_stream(stream_table(spark, source)), "update", log, checkpoint)
    out = log.current(spark)
    if out is None:
        return late_arrivals_stream(spark.read.parquet(source))
    return out


def tag_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag report kept current as constituent rows stream in."""
    source = table_path(data_dir, "constituents")
    checkpoint, result = _state(spark, "tag_report_stream", source)
    log = UpsertLog(result, ["cb_tag_name"])
    renamer = common.renamer(spark, data_dir)
    run_to_end(tag_counts_stream(stream_table(spark, source), renamer), "update", log, checkpoint)
    out = log.current(spark)
    if out is None:
        return tag_counts_stream(spark.read.parquet(source), renamer)
    return out.orderBy(F.col("cb_tag_count").desc(), F.col("cb_tag_name").asc())
