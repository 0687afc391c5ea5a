"""Per-row cleaning jobs over the raw exports, and audits of what they reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions import dates as D
from benefactor.functions.email import normalize_email as email_expr
from benefactor.functions.money import format_currency as currency_expr
from benefactor.functions.money import parse_amount as amount_expr
from benefactor.functions.records import label_background as background_expr
from benefactor.functions.salutation import normalize_salutation as salutation_expr
from benefactor.functions.tags import split_tags as split_expr
from benefactor.functions.text import clean_text as clean_expr
from benefactor.operators import records
from benefactor.plans import common
from benefactor.sources.csv_export import CONSTITUENT_COLUMNS


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the constituents export trimmed; missing values null."""
    return records.clean_all_text(common.constituents(spark, data_dir), CONSTITUENT_COLUMNS)


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized address of each email row, null when invalid."""
    return common.emails(spark, data_dir).select(
        "source_row", email_expr(F.col("email")).alias("email")
    )


def normalize_salutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import title (Mr./Mrs./Ms./Dr. or null) of each constituents row."""
    return common.constituents(spark, data_dir).select(
        "source_row", salutation_expr(F.col("salutation")).alias("cb_title")
    )


def label_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Job Title: <title>' note of each constituents row."""
    return common.constituents(spark, data_dir).select(
        "source_row", background_expr(clean_expr(F.col("title"))).alias("background")
    )


def parse_created_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation date of each constituents row from its mixed-format text."""
    return common.constituents(spark, data_dir).select(
        "source_row", D.parse_created_date(F.col("date_entered")).alias("created")
    )


def parse_donation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock time of each donation row."""
    return common.donations(spark, data_dir).select(
        "source_row", D.parse_donation_time(F.col("donation_date")).alias("ts")
    )


def format_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed donation time of each row printed as 'yyyy-MM-dd HH:mm:ss'."""
    return common.donations(spark, data_dir).select(
        "source_row", D.format_timestamp(D.parse_donation_time(F.col("donation_date"))).alias("ts_text")
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal amount of each donation row."""
    return common.donations(spark, data_dir).select(
        "source_row", amount_expr(F.col("donation_amount")).alias("amount")
    )


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed amount of each donation row printed as currency text."""
    return common.donations(spark, data_dir).select(
        "source_row", currency_expr(amount_expr(F.col("donation_amount"))).alias("amount_text")
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine cleaned columns the import reads from each constituents row."""
    return records.conform_columns(common.constituents(spark, data_dir))


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patron ID of every row of the three exports."""
    return (
        records.normalize_key(common.constituents(spark, data_dir), "constituents")
        .unionByName(records.normalize_key(common.emails(spark, data_dir), "constituent_emails"))
        .unionByName(records.normalize_key(common.donations(spark, data_dir), "donations"))
    )


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered list of trimmed tags of each constituents row."""
    return common.constituents(spark, data_dir).select(
        "source_row", split_expr(F.col("tags")).alias("tags")
    )


def salutation_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each cleaned salutation maps to an import title, and on how many rows."""
    c = common.constituents(spark, data_dir)
    return (
        c.select(clean_expr(F.col("salutation")).alias("salutation"))
        .groupBy("salutation")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("salutation", salutation_expr(F.col("salutation")).alias("cb_title"), "rows")
    )


def unparsed_created_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-date texts that are present but cannot be read, with their frequency."""
    c = common.constituents(spark, data_dir)
    v = c.select(clean_expr(F.col("date_entered")).alias("value"))
    # Aggregate first: parsing runs once per distinct text, not once per row.
    counts = v.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(D.parse_created_date(F.col("value")).isNull())
