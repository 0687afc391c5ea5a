"""Constituent-record jobs: keep-first, type, masking and export audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.dates import utc_date
from benefactor.functions.text import clean_text
from benefactor.operators import records
from benefactor.plans import common
from benefactor.sources.storage import Stages


def kept_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.dedupe_keep_first(records.conform_columns(common.constituents(spark, data_dir)))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First exported row of each cleaned ID, whole; null IDs form one group."""
    return kept_records(spark, data_dir)


def import_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows the import drops, with the row it keeps instead and what differs.

    One row per dropped (cleaned non-null ID, ``source_row``): ``kept_row``
    is the row the import keeps for that ID, and ``differing`` lists the
    cleaned import columns whose values differ between the two (nulls
    compared as values), in column order.  A dropped row that differs in the
    names is usually a second person sharing the ID, whose record the import
    silently loses.  Copies of a row (same ``source_row``) appear once, and a
    copy of the kept row is not a dropped row.

    The output is long (one row per dropped row), never a list per ID, so an
    ID used on a large share of all rows is no single task; the kept side is
    one row per ID, written as a table first, and meets the rows in a join
    that adaptive execution can then split for a hot ID.
    """
    conformed = records.conform_columns(common.constituents(spark, data_dir)).where(
        F.col("patron_id").isNotNull()
    )
    kept = Stages(spark, "row-lineage").keep(records.dedupe_keep_first(conformed), "kept")
    fields = [c for c in records.IMPORT_COLUMNS if c != "patron_id"]
    k = kept.select("patron_id", F.col("source_row").alias("kept_row"),
                    *[F.col(c).alias(f"_k_{c}") for c in fields])
    differs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_k_{c}")), F.lit(c)) for c in fields]),
        lambda x: x.isNotNull(),
    )
    # Copies are collapsed after the join, on the dropped rows only.  Dealing these
    # by row first leaves the join free to be split and keeps a hot ID spread.
    return (
        conformed.join(k, "patron_id")
        .where(F.col("source_row") != F.col("kept_row"))
        .select("patron_id", "source_row", "kept_row", differs.alias("differing"))
        .repartition("source_row")
        .dropDuplicates(["patron_id", "source_row"])
    )


def classify_constituent(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Person' or 'Company' for each kept record."""
    return records.with_type_and_masks(kept_records(spark, data_dir)).select("patron_id", "cb_type")


def mask_names_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names kept for people, company kept for companies."""
    return records.with_type_and_masks(kept_records(spark, data_dir)).select(
        "patron_id", "first_name", "last_name", "company"
    )


def raw_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs used on two or more distinct export rows, with their span and batches."""
    c = common.constituents(spark, data_dir).select(
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        "source_row",
        utc_date("exported_at").alias("batch"),
    ).where(F.col("patron_id").isNotNull())
    # Copies share source_row (and everything else): collapse them first.
    rows = c.distinct()
    return (
        rows.groupBy("patron_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("source_row").alias("first_row"),
            F.max("source_row").alias("last_row"),
            F.count_distinct("batch").alias("batches"),
        )
        .where(F.col("rows") >= 2)
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows delivered more than once, per table."""
    parts = []
    for name, df in (
        ("constituents", common.constituents(spark, data_dir)),
        ("constituent_emails", common.emails(spark, data_dir)),
        ("donations", common.donations(spark, data_dir)),
    ):
        parts.append(
            df.groupBy("source_row")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), "source_row", "copies")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and donation rows whose cleaned ID matches no constituent."""
    ids = records.normalize_key(common.constituents(spark, data_dir), "constituents").select(
        "patron_id"
    ).where(F.col("patron_id").isNotNull()).distinct()
    # As a table, the IDs are a plain scan: the join can be split for a hot ID.
    ids = Stages(spark, "orphans").keep(ids, "ids")
    children = records.normalize_key(common.emails(spark, data_dir), "constituent_emails").unionByName(
        records.normalize_key(common.donations(spark, data_dir), "donations")
    )
    # Null IDs match nothing, so they skip the join instead of meeting in one task.  A hash
    # table of the distinct IDs lets the rows stream past: an ID with very many is never sorted.
    unmatched = children.where(F.col("patron_id").isNotNull()).join(ids.hint("shuffle_hash"), "patron_id", "left_anti")
    orphans = unmatched.unionByName(children.where(F.col("patron_id").isNull()))
    return orphans.select("source_table", "source_row", "patron_id")
