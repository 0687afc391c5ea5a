"""The import table: one cleaned, enriched row per constituent ID.

Plan shape: the kept records, the first two email candidates per ID and the
fused giving rollup are each one grouped aggregation on the ID; the three
meet in ID-to-ID joins (one row per ID on every side, so no join is skewed)
and every column is then a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefactor.functions.dates import format_created_at, format_timestamp, parse_created_date
from benefactor.functions.money import format_currency
from benefactor.functions.records import label_background
from benefactor.functions.salutation import normalize_salutation
from benefactor.functions.tags import concat_tags, dedupe_tags, split_tags
from benefactor.operators.emails import first_candidates, pick_emails
from benefactor.operators.donations import giving_rollup
from benefactor.operators.records import with_type_and_masks
from benefactor.operators.tags import TagRenamer

# Columns of the import table, in file order.
IMPORT_TABLE_COLUMNS = (
    "cb_constituent_id",
    "cb_constituent_type",
    "cb_first_name",
    "cb_last_name",
    "cb_company_name",
    "cb_created_at",
    "cb_email_1_standardized",
    "cb_email_2_standardized",
    "cb_title",
    "cb_tags",
    "cb_background_information",
    "cb_lifetime_donation_amount",
    "cb_most_recent_donation_date",
    "cb_most_recent_donation_amount",
)


def header_name(column: str) -> str:
    """File header of an import column: 'cb_email_1_standardized' -> 'CB Email 1 (Standardized)'."""
    suffix = ""
    if column.endswith("_standardized"):
        column, suffix = column[: -len("_standardized")], " (Standardized)"
    words = []
    for w in column.split("_"):
        if w in ("cb", "id"):
            words.append(w.upper())
        else:
            words.append(w[:1].upper() + w[1:])
    return " ".join(words) + suffix


def typed_records(kept: DataFrame, renamer: TagRenamer) -> DataFrame:
    """Kept records with type, masked names and the renamed ``tag_list``."""
    typed = with_type_and_masks(kept).withColumn(
        "tag_list", split_tags(F.col("tags"), already_clean=True)
    )
    return renamer.map_lists(typed, "tag_list")


def import_values(joined: DataFrame, *carry: str) -> DataFrame:
    """``source_row`` and the import columns of typed records with candidates and giving."""
    email1, email2 = pick_emails(F.col("primary_email"), F.col("candidates"))
    return joined.select(
        "source_row",
        F.col("patron_id").alias("cb_constituent_id"),
        F.col("cb_type").alias("cb_constituent_type"),
        F.col("first_name").alias("cb_first_name"),
        F.col("last_name").alias("cb_last_name"),
        F.col("company").alias("cb_company_name"),
        format_created_at(parse_created_date(F.col("date_entered"))).alias("cb_created_at"),
        email1.alias("cb_email_1_standardized"),
        email2.alias("cb_email_2_standardized"),
        normalize_salutation(F.col("salutation")).alias("cb_title"),
        concat_tags(dedupe_tags(F.col("tag_list"))).alias("cb_tags"),
        label_background(F.col("title")).alias("cb_background_information"),
        format_currency(F.col("total")).alias("cb_lifetime_donation_amount"),
        format_timestamp(F.col("latest_ts")).alias("cb_most_recent_donation_date"),
        format_currency(F.col("latest_amount")).alias("cb_most_recent_donation_amount"),
        *carry,
    )


def enrich_records(
    kept: DataFrame, valid_emails: DataFrame, paid: DataFrame, renamer: TagRenamer
) -> DataFrame:
    """Kept records joined to their candidates and giving, with typed columns.

    Returns ``source_row`` and the import columns as nullable values.
    """
    cands = first_candidates(valid_emails, 2)
    giving = giving_rollup(paid)
    typed = typed_records(kept, renamer)
    return import_values(typed.join(cands, "patron_id", "left").join(giving, "patron_id", "left"))


def as_import_layout(enriched: DataFrame, keep_row: bool = False) -> DataFrame:
    """Fourteen text columns with '' for missing (plus ``source_row`` if asked)."""
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in IMPORT_TABLE_COLUMNS]
    if keep_row:
        cols = [F.col("source_row")] + cols
    return enriched.select(*cols)


def with_headers(table: DataFrame) -> DataFrame:
    """Rename import columns to the file headers."""
    return table.select(*[F.col(c).alias(header_name(c)) for c in IMPORT_TABLE_COLUMNS])
