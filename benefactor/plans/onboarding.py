"""The onboarding jobs: import table, QA report, full run, batch merges.

``constituent_import`` is the flagship job.  ``full_import_run`` writes the
import table, then its QA report, then the tag report, each as a headed CSV
published atomically.  ``constituent_import_upsert`` keeps an import table
current by merging export batches one by one with recorded progress.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.dates import utc_date
from benefactor.operators import donations as donation_ops
from benefactor.operators import emails as email_ops
from benefactor.operators import quality
from benefactor.operators.import_table import (
    IMPORT_TABLE_COLUMNS,
    as_import_layout,
    enrich_records,
    header_name,
)
from benefactor.operators.records import conform_columns, dedupe_keep_first, keep_first
from benefactor.operators.tags import TagRenamer, tag_counts, tag_pairs
from benefactor.plans import common
from benefactor.sources.csv_export import write_csv
from benefactor.sources.storage import Stages, path_exists, point_to, work_dir
from benefactor.sources.tables import table_path


def build_import_table(
    constituents: DataFrame,
    emails: DataFrame,
    donations: DataFrame,
    renamer: TagRenamer,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Import table with ``source_row`` of each kept record (unsorted).

    ``kept`` replaces the keep-first records when given (batch merges).
    """
    if kept is None:
        kept = dedupe_keep_first(conform_columns(constituents))
    enriched = enrich_records(
        kept,
        email_ops.filter_valid_emails(emails),
        donation_ops.filter_paid(donations),
        renamer,
    )
    return as_import_layout(enriched, keep_row=True)


def _import_with_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_import_table(
        common.constituents(spark, data_dir),
        common.emails(spark, data_dir),
        common.donations(spark, data_dir),
        common.renamer(spark, data_dir),
    )


def constituent_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, enriched row per constituent ID, in export order."""
    return _import_with_rows(spark, data_dir).orderBy("source_row").select(*IMPORT_TABLE_COLUMNS)


def qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues the five quality rules find in the import table."""
    table = _import_with_rows(spark, data_dir).withColumnRenamed("source_row", "_row")
    return quality.qa_report(table)


# -- full run -------------------------------------------------------------------

QA_HEADERS = {"cb_constituent_id": "CB Constituent ID", "issue_code": "Issue Code", "message": "Message"}
TAG_HEADERS = {"cb_tag_name": "CB Tag Name", "cb_tag_count": "CB Tag Count"}


def _write_counted(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as a report and return its row count, observed during the write.

    The count is an observed metric of the final stage (above any sort), so
    it costs no second pass over the data.
    """
    rows = Observation()
    write_csv(df.observe(rows, F.count(F.lit(1)).alias("rows")), path, single_file=single_file)
    return int(rows.get["rows"])


def run_import(
    spark: SparkSession,
    constituents: DataFrame,
    emails: DataFrame,
    donations: DataFrame,
    snapshots_mapping: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write the import table, its QA report and the tag report as a new version in ``out_dir``.

    Returns (output, rows) for the three files, counted while they are
    written.  The import table is cached once and feeds both its file and
    the QA rules; QA never blocks the import, which is written first.  Only
    when all three are complete does the run become the current version, in one step: after
    a stop at any point, ``current_version`` is the last complete run.  Earlier runs stay in
    their folders until whoever owns ``out_dir`` removes them.
    """
    version = f"run-{uuid.uuid4().hex}"
    out_dir, versions = f"{out_dir}/{version}", out_dir
    renamer = TagRenamer(snapshots_mapping)
    table = build_import_table(constituents, emails, donations, renamer).persist()
    try:
        ordered = table.orderBy("source_row")
        n_import = _write_counted(
            ordered.select(*[F.col(c).alias(header_name(c)) for c in IMPORT_TABLE_COLUMNS]),
            f"{out_dir}/constituents",
        )
        issues = quality.qa_report(table.withColumnRenamed("source_row", "_row"))
        n_qa = _write_counted(
            issues.select(*[F.col(k).alias(v) for k, v in QA_HEADERS.items()]),
            f"{out_dir}/qa",
            single_file=False,
        )
    finally:
        table.unpersist()
    tags = tag_counts(tag_pairs(constituents, renamer))
    n_tags = _write_counted(
        tags.select(*[F.col(k).alias(v) for k, v in TAG_HEADERS.items()]), f"{out_dir}/tags"
    )
    point_to(spark, versions, version)
    return spark.createDataFrame(
        [("constituents", n_import), ("qa", n_qa), ("tags", n_tags)], "output string, rows long"
    )


def full_import_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run import, QA and tag report end to end; rows written per output."""
    if out_dir is None:
        out_dir = work_dir(spark, "full_import_run", data_dir) + "/outputs"
    return run_import(
        spark,
        common.constituents(spark, data_dir),
        common.emails(spark, data_dir),
        common.donations(spark, data_dir),
        common.mapping_in_force(spark, data_dir),
        out_dir,
    )


# -- batch merges -----------------------------------------------------------------

def merge_layers(
    constituents: DataFrame, state_dir: str, derive: Callable[[DataFrame, DataFrame], None] | None = None
) -> DataFrame:
    """Record the kept rows of each export batch (UTC export date) and return those of all batches.

    Within a batch the smallest ``source_row`` per cleaned ID wins.  Every batch's winners
    are one folder ``layers/batch=<date>``, so a merge writes only the new batches.
    Batches recorded earlier stay, also when ``constituents`` no longer holds them.
    ``derive(layers, touched)`` may build on the new layers before they are recorded as
    merged; ``touched`` are the IDs that any new or replaced batch has or had.

    Every batch is recorded with its number of rows and an order-free hash of
    them.  Batches that are new or have other rows than last recorded (part of a
    day's export came later, or it was corrected) are
    merged in one pass (one shuffle by batch and ID) and written with dynamic
    partition overwrite, so each replaces its own folder and nothing is merged
    twice.  They are recorded only after the layers are committed, so a stopped
    run takes them again.
    """
    spark = constituents.sparkSession
    conformed = conform_columns(constituents, utc_date("exported_at").alias("batch"))
    progress_path = f"{state_dir}/merged-batches"
    layers_path = f"{state_dir}/layers"
    # A hash skips nulls, so which values are null is hashed too; a sum, unlike XOR, counts equal rows.
    values = [F.col(c) for c in conformed.columns]
    row_hash = F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(20,0)")
    sizes = conformed.where(F.col("batch").isNotNull()).groupBy("batch").agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("digest"), F.lit(1).alias("version")
    )
    if path_exists(spark, progress_path):
        recorded = spark.read.schema(sizes.schema).parquet(progress_path)
        recorded = recorded.groupBy("batch").agg(
            F.max_by(F.struct("rows", "digest"), F.coalesce("version", F.lit(0))).alias("merged"),
            F.max(F.coalesce("version", F.lit(0))).alias("last"),
        )
        sizes = (
            sizes.join(recorded, "batch", "left")
            .where("not (rows <=> merged.rows and digest <=> merged.digest)")
            .select("batch", "rows", "digest", (F.coalesce("last", F.lit(0)) + 1).alias("version"))
        )
    stages = Stages(spark, "changed-batches")
    changed = stages.keep(sizes, "changed")
    winners = keep_first(conformed.join(changed, "batch", "left_semi"), ["batch", "patron_id"])
    if changed.isEmpty() and path_exists(spark, layers_path):
        return spark.read.schema(winners.schema).parquet(layers_path)
    touched = winners.select("patron_id")
    if derive:
        if path_exists(spark, layers_path):
            replaced = spark.read.schema(winners.schema).parquet(layers_path).join(changed, "batch", "left_semi")
            touched = touched.unionByName(replaced.select("patron_id"))
        touched = stages.keep(touched.distinct(), "touched")
    (
        winners.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(layers_path)
    )
    layers = spark.read.schema(winners.schema).parquet(layers_path)
    if derive:
        derive(layers, touched)
    changed.write.mode("append").parquet(progress_path)
    return layers


def merge_batches(constituents: DataFrame, state_dir: str) -> DataFrame:
    """Merge export batches in date order into one record per ID, that of its latest batch.

    A later batch replaces the whole record, and IDs absent from later batches keep
    theirs.  Returns the conformed columns plus ``batch``; an export without rows gives none.
    """
    layers = merge_layers(constituents, state_dir)
    values = [c for c in layers.columns if c not in ("patron_id", "batch")]
    latest = layers.groupBy("patron_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in values + ["batch"]]), "batch").alias("_v")
    )
    return latest.select("patron_id", *[F.col(f"_v.{c}").alias(c) for c in values + ["batch"]])


def constituent_import_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Import table kept current by merging constituent export batches in date order."""
    c = common.constituents(spark, data_dir)
    if state_dir is None:
        state_dir = work_dir(spark, "constituent_import_upsert", table_path(data_dir, "constituents"))
    merged = merge_batches(c, state_dir).drop("batch")
    table = build_import_table(
        c, common.emails(spark, data_dir), common.donations(spark, data_dir),
        common.renamer(spark, data_dir), kept=merged,
    )
    return table.orderBy("source_row").select(*IMPORT_TABLE_COLUMNS)


def import_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import columns that the change batches altered, per constituent ID."""
    base = constituent_import(spark, data_dir)
    merged = constituent_import_upsert(spark, data_dir)
    a = base.select(*[F.col(c).alias(f"a_{c}") for c in IMPORT_TABLE_COLUMNS])
    b = merged.select(*[F.col(c).alias(f"b_{c}") for c in IMPORT_TABLE_COLUMNS])
    joined = a.join(b, F.col("a_cb_constituent_id") == F.col("b_cb_constituent_id"))
    diffs = F.filter(
        F.array(*[F.when(F.col(f"a_{c}") != F.col(f"b_{c}"), F.lit(c)) for c in IMPORT_TABLE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        F.col("a_cb_constituent_id").alias("cb_constituent_id"), diffs.alias("changed")
    ).where(F.size("changed") > 0)
