"""Donation rows: paid filter, parsing and per-ID giving aggregates.

All aggregates are plain grouped aggregations: Spark combines partial
results inside each task before the shuffle, so the catch-all account that
holds a large share of all gifts costs one row per task, not a hot reducer.

Tests on parsed values (amount or time present) are applied to the grouped
result, not to the rows: a row filter on a parsed column is pushed below the
projection by the optimizer and would parse every row twice, while the
aggregates already skip nulls.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefactor.functions.dates import parse_donation_time
from benefactor.functions.money import TOTAL_TYPE, parse_amount
from benefactor.functions.text import clean_text

PAID_STATUS = "paid"


def normalized_status(c: str = "status"):
    return F.lower(clean_text(F.col(c)))


def parsed_donations(donations: DataFrame, *extra: str) -> DataFrame:
    """``source_row``, cleaned ``patron_id``, parsed ``amount`` and ``ts``."""
    return donations.select(
        "source_row",
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        parse_amount(F.col("donation_amount")).alias("amount"),
        parse_donation_time(F.col("donation_date")).alias("ts"),
        *extra,
    )


def filter_paid(donations: DataFrame, *extra: str, status_col: str = "status") -> DataFrame:
    """Paid rows with amount and time parsed; without a status column all rows.

    ``extra`` columns are carried along unchanged.
    """
    if status_col in donations.columns:
        donations = donations.where(normalized_status(status_col) == F.lit(PAID_STATUS))
    return parsed_donations(donations, *extra)


def is_paid(status_col: str = "status"):
    return normalized_status(status_col) == F.lit(PAID_STATUS)


def filter_parsed(paid: DataFrame) -> DataFrame:
    """Marks rows usable for the total (amount) and for the latest gift (time)."""
    return (
        paid.withColumn("in_total", F.col("amount").isNotNull())
        .withColumn("in_latest", F.col("ts").isNotNull())
        .where(F.col("in_total") | F.col("in_latest"))
    )


_LONG_MAX = 9223372036854775807
_ROW_SPAN = 10**20


def latest_order_key(ts: str = "ts", source_row: str = "source_row"):
    """Ordering key of a dated gift: later time first, then smaller ``source_row``.

    One ``decimal(38,0)``: wall-clock microseconds times 10^20 plus
    (max long - source_row).  A single comparable value lets ``max`` and
    ``max_by`` run as hash aggregations (a struct would force sorting every
    row).  Null when the gift is undated, so undated gifts never win.
    """
    t = F.col(ts)
    micros = (
        (F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60)
        * F.lit(1_000_000)
        + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )
    key = micros.cast("decimal(38,0)") * F.lit(Decimal(_ROW_SPAN)).cast("decimal(21,0)") + (
        F.lit(_LONG_MAX) - F.col(source_row)
    ).cast("decimal(38,0)")
    return F.when(t.isNotNull(), key.cast("decimal(38,0)"))


def first_order_key(ts: str = "ts", source_row: str = "source_row"):
    """Ordering key of a dated gift: earlier time first, then smaller ``source_row``.

    The mirror of :func:`latest_order_key` for ``min`` and ``min_by``.
    """
    t = F.col(ts)
    micros = (
        (F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60)
        * F.lit(1_000_000)
        + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )
    key = micros.cast("decimal(38,0)") * F.lit(Decimal(_ROW_SPAN)).cast("decimal(21,0)") + F.col(
        source_row
    ).cast("decimal(38,0)")
    return F.when(t.isNotNull(), key.cast("decimal(38,0)"))


def latest_aggregates(ts: str = "ts", amount: str = "amount", source_row: str = "source_row"):
    """(latest_ts, latest_amount) aggregate columns over gifts of one group."""
    key = latest_order_key(ts, source_row)
    return (
        F.max_by(F.col(ts), key).alias("latest_ts"),
        F.max_by(F.col(amount), key).alias("latest_amount"),
    )


def lifetime_total(paid: DataFrame) -> DataFrame:
    """Exact sum of the parsed paid amounts per non-null ID."""
    return (
        paid.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("total"))
        .where(F.col("total").isNotNull())
    )


def latest_donation(paid: DataFrame) -> DataFrame:
    """Latest dated paid gift per ID; ties go to the smallest source_row."""
    return (
        paid.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(*latest_aggregates())
        .where(F.col("latest_ts").isNotNull())
    )


def giving_rollup(paid: DataFrame) -> DataFrame:
    """Lifetime total and latest gift in one aggregation over the paid rows.

    ``total`` is null when no paid row has an amount; ``latest_*`` are null
    when none is dated.
    """
    return (
        paid.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("total"), *latest_aggregates())
        .where(F.col("total").isNotNull() | F.col("latest_ts").isNotNull())
    )
