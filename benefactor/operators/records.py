"""Constituent records: conform, key, keep-first, type and name masking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefactor.functions.records import classify_constituent
from benefactor.functions.text import clean_text

# Columns of a constituents export that the import reads; patron_id is required.
IMPORT_COLUMNS = (
    "patron_id",
    "first_name",
    "last_name",
    "date_entered",
    "primary_email",
    "company",
    "salutation",
    "title",
    "tags",
)


def clean_all_text(constituents: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``source_row`` plus every named text column cleaned."""
    return constituents.select(
        "source_row", *[clean_text(F.col(c).cast("string")).alias(c) for c in columns]
    )


def conform_columns(constituents: DataFrame, *carry: Column) -> DataFrame:
    """The nine import columns, cleaned; absent optional columns are null.

    ``carry`` adds further columns unchanged.  Raises ``ValueError`` naming
    ``patron_id`` when the key column is absent.
    """
    present = set(constituents.columns)
    if "patron_id" not in present:
        raise ValueError("constituents export has no patron_id column")
    cols = [F.col("source_row")]
    for c in IMPORT_COLUMNS:
        if c in present:
            cols.append(clean_text(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return constituents.select(*cols, *carry)


def normalize_key(df: DataFrame, source_table: str) -> DataFrame:
    """(``source_table``, ``source_row``, cleaned ``patron_id``) for every row."""
    return df.select(
        F.lit(source_table).alias("source_table"),
        "source_row",
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
    )


def keep_first(df: DataFrame, key: str | list[str], order: str = "source_row") -> DataFrame:
    """The whole row with the smallest ``order`` per key; null keys form one group.

    A grouped ``min`` over a struct led by the order column: partial
    aggregation collapses each key inside every task before the shuffle, so a
    key holding a large share of the rows costs one row per task.  Rows equal
    in ``order`` are copies, so the choice among them does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[f"_first.{c}" for c in [order] + others])


def dedupe_keep_first(conformed: DataFrame) -> DataFrame:
    """First exported row of each cleaned ID, whole and unmerged."""
    kept = keep_first(conformed, "patron_id")
    return kept.select("source_row", *IMPORT_COLUMNS)


def with_type_and_masks(kept: DataFrame) -> DataFrame:
    """Adds ``cb_type`` and masks names or company by it."""
    cb_type = classify_constituent(F.col("first_name"), F.col("last_name"), F.col("company"))
    person = F.col("cb_type") == F.lit("Person")
    return kept.withColumn("cb_type", cb_type).select(
        *[c for c in kept.columns if c not in ("first_name", "last_name", "company")],
        "cb_type",
        F.when(person, F.col("first_name")).alias("first_name"),
        F.when(person, F.col("last_name")).alias("last_name"),
        F.when(~person, F.col("company")).alias("company"),
    )


def null_safe_key(c: str) -> Column:
    """Join key that also matches null IDs with each other."""
    return F.coalesce(F.col(c), F.lit("\u0000null"))
