"""Giving jobs: paid rows, lifetime totals, latest gifts and giving analytics.

Amounts are exact decimals end to end; sums are ``decimal(38,6)``.  Every
per-ID or per-group figure is a grouped aggregation with partial
aggregation before the shuffle; rankings keep their top rows inside each
task before the shuffle (a window group limit), so no task ever holds all
donors of a year or of the catch-all account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.functions.dates import parse_donation_time
from benefactor.functions.money import TOTAL_TYPE, format_currency, parse_amount
from benefactor.functions.text import clean_text
from benefactor.operators import donations as ops
from benefactor.plans import common
from benefactor.sources.storage import fresh_dir, unsorted_parts
from benefactor.plans.records import kept_records

LAPSE_CUTOFF = dt.datetime(2024, 1, 1, 0, 0, 0)
TOP_DONORS_K = 100
TOP_DONORS_PER_YEAR_K = 10

# Gift-size bands: order, label, lower bound (inclusive), upper bound (exclusive).
GIFT_BANDS = (
    (1, "negative", None, 0),
    (2, "zero", 0, 0),
    (3, "under 50", 0, 50),
    (4, "50-99", 50, 100),
    (5, "100-249", 100, 250),
    (6, "250-999", 250, 1000),
    (7, "1000-4999", 1000, 5000),
    (8, "5000+", 5000, None),
)


def _paid(spark, data_dir, *extra):
    return ops.filter_paid(common.donations(spark, data_dir), *extra)


def _sum_total(c="amount"):
    return F.sum(c).cast(TOTAL_TYPE)


def filter_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donation rows whose status means paid, amount and time parsed."""
    return _paid(spark, data_dir)


def filter_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid rows usable for the lifetime total and/or the latest-gift choice."""
    return ops.filter_parsed(_paid(spark, data_dir))


def lifetime_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact paid total per ID (refunds excluded, IDs without a constituent included)."""
    return ops.lifetime_total(_paid(spark, data_dir))


def latest_donation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest dated paid gift per ID and its amount."""
    return ops.latest_donation(_paid(spark, data_dir))


def join_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency text of each kept record's lifetime total, null without one."""
    kept = kept_records(spark, data_dir).select("patron_id")
    totals = ops.lifetime_total(_paid(spark, data_dir))
    return kept.join(totals, "patron_id", "left").select(
        "patron_id", format_currency(F.col("total")).alias("lifetime_text")
    )


def join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed date and amount of each kept record's latest paid gift."""
    kept = kept_records(spark, data_dir).select("patron_id")
    latest = ops.latest_donation(_paid(spark, data_dir))
    return kept.join(latest, "patron_id", "left").select(
        "patron_id",
        F.date_format("latest_ts", "yyyy-MM-dd HH:mm:ss").alias("latest_date_text"),
        format_currency(F.col("latest_amount")).alias("latest_amount_text"),
    )


# -- quarantine and profiling -------------------------------------------------

QUARANTINE_REASONS = (
    "MISSING_ID",
    "BAD_AMOUNT",
    "MISSING_AMOUNT",
    "BAD_DATE",
    "MISSING_DATE",
    "MISSING_STATUS",
)


def with_quarantine_reasons(donations: DataFrame) -> DataFrame:
    """Every donation row with cleaned ``patron_id`` and its ``reasons`` (maybe empty)."""
    pid = clean_text(F.col("patron_id").cast("string"))
    amount_text = clean_text(F.col("donation_amount"))
    date_text = clean_text(F.col("donation_date"))
    status_text = (
        clean_text(F.col("status")) if "status" in donations.columns else F.lit("present")
    )
    checks = [
        pid.isNull(),
        amount_text.isNotNull() & parse_amount(F.col("donation_amount")).isNull(),
        amount_text.isNull(),
        date_text.isNotNull() & parse_donation_time(F.col("donation_date")).isNull(),
        date_text.isNull(),
        status_text.isNull(),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, QUARANTINE_REASONS)]),
        lambda r: r.isNotNull(),
    )
    return donations.withColumn("reasons", reasons).withColumn("patron_id", pid)


def write_donation_quarantine(donations: DataFrame, folder: str) -> DataFrame:
    """Write usable and quarantined donation rows apart, in one pass, and return all as written.

    ``folder`` must be new.  It gets a part ``quarantined=false``, rows the import can use,
    and a part ``quarantined=true``, each row with its ``reasons``.
    """
    tagged = with_quarantine_reasons(donations).withColumn("quarantined", F.size("reasons") > 0)
    with unsorted_parts(donations.sparkSession, 2):
        tagged.write.partitionBy("quarantined").parquet(folder)
    return donations.sparkSession.read.schema(tagged.schema).parquet(folder)


def donation_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Donation rows the import cannot fully use, with their reasons, set apart in ``folder``."""
    written = write_donation_quarantine(common.donations(spark, data_dir), folder or fresh_dir(spark, "donation_quarantine"))
    return written.where("quarantined").select("source_row", "patron_id", "reasons")


def donation_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, parse success, amount sum and distinct IDs per normalized status."""
    d = common.donations(spark, data_dir)
    p = ops.parsed_donations(d, ops.normalized_status("status").alias("status"))
    return p.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("amount").alias("with_amount"),
        F.count("ts").alias("with_date"),
        _sum_total().alias("amount_sum"),
        F.count_distinct("patron_id").alias("ids"),
    )


# -- yearly, campaign and monthly figures --------------------------------------

def yearly_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid gifts, amount and distinct donors per calendar year of the gift."""
    p = _paid(spark, data_dir)
    return p.groupBy(F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("gifts"),
        _sum_total().alias("amount_total"),
        F.count_distinct("patron_id").alias("donors"),
    ).where(F.col("year").isNotNull())


def campaign_paid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid gifts, amount and distinct donors per cleaned campaign."""
    p = _paid(spark, data_dir, clean_text(F.col("campaign")).alias("campaign"))
    return p.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("gifts"),
        _sum_total().alias("amount_total"),
        F.count_distinct("patron_id").alias("donors"),
    )


def campaign_first_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New donors per campaign of their first gift, and how many gave again within a year.

    A donor's first gift is the earliest dated paid gift (ties: smallest
    ``source_row``); its cleaned campaign (null when none) acquired the
    donor.  The donor gave again when another paid gift row is dated no later
    than one calendar year after the first.  A re-delivered copy of the first
    row (same ``source_row``) is not a second gift.

    Plan: copies of a row are dropped by ID and row, which spreads a hot donor
    over all tasks; then the two earliest gifts of each donor, picked inside
    each task before they meet, tell whether and when the donor gave again.
    """
    gifts = _paid(spark, data_dir, clean_text(F.col("campaign")).alias("campaign")).where(
        F.col("patron_id").isNotNull() & F.col("ts").isNotNull()
    )
    gifts = gifts.dropDuplicates(["patron_id", "source_row"]).withColumn("order", ops.first_order_key())
    place = F.row_number().over(Window.partitionBy("patron_id").orderBy("order"))
    earliest = gifts.withColumn("place", place).where(F.col("place") <= 2)
    first, second = F.col("place") == 1, F.col("place") == 2
    per_donor = earliest.groupBy("patron_id").agg(
        F.max(F.when(first, F.col("campaign"))).alias("campaign"),
        F.max(F.when(first, F.col("ts"))).alias("first"),
        F.max(F.when(second, F.col("ts"))).alias("second"),
    )
    soon = F.col("second") <= F.col("first") + F.make_ym_interval(F.lit(1), F.lit(0))
    per_donor = per_donor.select("campaign", F.coalesce(soon, F.lit(False)).cast("int").alias("gave_again"))
    return per_donor.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("new_donors"),
        F.sum("gave_again").cast("long").alias("gave_again_within_year"),
        (F.sum("gave_again") / F.count(F.lit(1))).cast("double").alias("second_gift_rate"),
    )


def donor_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors of each first-gift year who give again in each later year."""
    p = _paid(spark, data_dir).where(F.col("patron_id").isNotNull())
    # Years per donor are bounded by the calendar: one small sorted set per ID.
    years = p.groupBy("patron_id").agg(F.array_sort(F.collect_set(F.year("ts"))).alias("years")).where(
        F.size("years") > 0
    )
    per_donor = years.select(
        F.col("years")[0].alias("cohort"), F.explode("years").alias("year")
    )
    cells = per_donor.groupBy("cohort", "year").agg(F.count(F.lit(1)).alias("donors"))
    sizes = cells.where(F.col("year") == F.col("cohort")).select(
        "cohort", F.col("donors").alias("cohort_size")
    )
    return cells.join(sizes, "cohort").select(
        "cohort",
        "year",
        "donors",
        "cohort_size",
        (F.col("donors") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def monthly_paid_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly paid gifts and amount, empty months included, with a 12-month trailing sum.

    The trailing sum spreads each month's total to itself and the eleven
    following months and regroups: a partitioned aggregation, not a global
    window.
    """
    p = _paid(spark, data_dir)
    monthly = p.groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("gifts"),
        F.coalesce(_sum_total(), F.lit(0).cast(TOTAL_TYPE)).alias("amount_total"),
    ).where(F.col("month").isNotNull())
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    filled = months.join(monthly, "month", "left").select(
        "month",
        F.coalesce("gifts", F.lit(0).cast("long")).alias("gifts"),
        F.coalesce("amount_total", F.lit(0).cast(TOTAL_TYPE)).alias("amount_total"),
    )
    spread = monthly.select(
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.add_months("month", k))
        ).alias("month"),
        "amount_total",
    )
    trailing = spread.groupBy("month").agg(_sum_total("amount_total").alias("trailing_12m_total"))
    return filled.join(trailing, "month", "left").select(
        "month",
        "gifts",
        "amount_total",
        F.coalesce("trailing_12m_total", F.lit(0).cast(TOTAL_TYPE)).alias("trailing_12m_total"),
    )


def _band_of(amount):
    out = None
    for order, _, lo, hi in GIFT_BANDS:
        if lo is None:
            cond = amount < hi
        elif hi is None:
            cond = amount >= lo
        elif lo == hi:
            cond = amount == lo
        elif lo == 0:
            cond = (amount > lo) & (amount < hi)
        else:
            cond = (amount >= lo) & (amount < hi)
        out = (F.when if out is None else out.when)(cond, F.lit(order))
    return out


def gift_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of paid gift amounts over eight fixed bands, all bands listed."""
    p = _paid(spark, data_dir)
    # Null amounts fall in no band; the band table's left join drops that group.
    hist = p.groupBy(_band_of(F.col("amount")).alias("band_order")).agg(
        F.count(F.lit(1)).alias("gifts"),
        _sum_total().alias("amount_total"),
        F.count_distinct("patron_id").alias("donors"),
    )
    bands = spark.createDataFrame(
        [(o, label) for o, label, _, _ in GIFT_BANDS], "band_order int, band string"
    )
    return bands.join(F.broadcast(hist), "band_order", "left").select(
        "band_order",
        "band",
        F.coalesce("gifts", F.lit(0).cast("long")).alias("gifts"),
        F.coalesce("amount_total", F.lit(0).cast(TOTAL_TYPE)).alias("amount_total"),
        F.coalesce("donors", F.lit(0).cast("long")).alias("donors"),
    )


def refund_rate_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of settled (paid or refunded) gifts that were refunded, per campaign."""
    d = common.donations(spark, data_dir)
    s = d.select(
        clean_text(F.col("campaign")).alias("campaign"), ops.normalized_status().alias("status")
    ).where(F.col("status").isin("paid", "refunded"))
    agg = s.groupBy("campaign").agg(
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid_rows"),
        F.count(F.when(F.col("status") == "refunded", 1)).alias("refunded_rows"),
    )
    return agg.withColumn(
        "refund_share",
        (F.col("refunded_rows") / (F.col("paid_rows") + F.col("refunded_rows"))).cast("double"),
    )


# -- donor-level views ----------------------------------------------------------

def lapsed_donors(spark: SparkSession, data_dir: str, cutoff: dt.datetime = LAPSE_CUTOFF) -> DataFrame:
    """Kept constituents whose latest dated paid gift is before the cutoff."""
    kept = kept_records(spark, data_dir).select("patron_id").where(F.col("patron_id").isNotNull())
    rollup = ops.giving_rollup(_paid(spark, data_dir))
    return (
        kept.join(rollup, "patron_id")
        .where(F.col("latest_ts") < F.lit(cutoff).cast("timestamp_ntz"))
        .select("patron_id", "latest_ts", "latest_amount", "total")
    )


def yearly_donor_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donor's paid amount per year beside the previous year's."""
    p = _paid(spark, data_dir).where(F.col("patron_id").isNotNull())
    yearly = p.groupBy("patron_id", F.year("ts").alias("year")).agg(
        F.coalesce(_sum_total(), F.lit(0).cast(TOTAL_TYPE)).alias("amount")
    ).where(F.col("year").isNotNull())
    w = Window.partitionBy("patron_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_amount = F.lag("amount").over(w)
    out = yearly.select(
        "patron_id",
        "year",
        "amount",
        F.when(prev_year == F.col("year") - 1, prev_amount).alias("prev_amount"),
    )
    return out.withColumn("change", (F.col("amount") - F.col("prev_amount")).cast(TOTAL_TYPE))


# Donor-flow categories, in report column order.
DONOR_FLOW = ("new", "reactivated", "upgraded", "unchanged", "downgraded", "lapsed")


def donor_upgrade_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor flow per calendar year against the year before.

    A donor giving in a year is *new* in its first year of giving,
    *reactivated* when it gave before but not the year before, and otherwise
    *upgraded*, *unchanged* or *downgraded* as its paid amount (the same
    yearly amount as ``yearly_donor_change``) rose, stayed or fell.  A donor
    who gave the year before but not this year is *lapsed* this year, for
    years up to the last year with gifts.  One row per year with counts.

    Donor-years come from one grouped aggregation; the per-donor windows
    then hold at most one row per calendar year, so a hot donor is a few
    rows, not a hot task.
    """
    p = _paid(spark, data_dir).where(F.col("patron_id").isNotNull())
    yearly = p.groupBy("patron_id", F.year("ts").alias("year")).agg(
        F.coalesce(_sum_total(), F.lit(0).cast(TOTAL_TYPE)).alias("amount")
    ).where(F.col("year").isNotNull())
    w = Window.partitionBy("patron_id").orderBy("year")
    prev_year, prev_amount = F.lag("year").over(w), F.lag("amount").over(w)
    next_year = F.lead("year").over(w)
    flagged = yearly.select(
        "year",
        F.when(prev_year.isNull(), F.lit("new"))
        .when(prev_year < F.col("year") - 1, F.lit("reactivated"))
        .when(F.col("amount") > prev_amount, F.lit("upgraded"))
        .when(F.col("amount") < prev_amount, F.lit("downgraded"))
        .otherwise(F.lit("unchanged"))
        .alias("flow"),
        (next_year.isNull() | (next_year > F.col("year") + 1)).alias("lapses_next"),
    )
    giving = flagged.select("year", "flow")
    lapsed = flagged.where("lapses_next").select(
        (F.col("year") + 1).alias("year"), F.lit("lapsed").alias("flow")
    )
    per_year = (
        giving.unionByName(lapsed)
        .groupBy("year")
        .agg(
            *[F.count(F.when(F.col("flow") == F.lit(f), 1)).alias(f) for f in DONOR_FLOW],
            F.count(F.when(F.col("flow") != F.lit("lapsed"), 1)).alias("_givers"),
        )
    )
    # One row per calendar year: the last year with gifts bounds the lapses.
    last_year = F.max(F.when(F.col("_givers") > 0, F.col("year"))).over(Window.partitionBy())
    return (
        per_year.withColumn("_last", last_year)
        .where(F.col("year") <= F.col("_last"))
        .drop("_givers", "_last")
    )


def top_donors_per_year(spark: SparkSession, data_dir: str, k: int = TOP_DONORS_PER_YEAR_K) -> DataFrame:
    """The k largest paid givers of each gift year (ties by ID)."""
    p = _paid(spark, data_dir).where(F.col("patron_id").isNotNull())
    sums = p.groupBy(F.year("ts").alias("year"), "patron_id").agg(_sum_total().alias("amount")).where(
        F.col("year").isNotNull() & F.col("amount").isNotNull()
    )
    w = Window.partitionBy("year").orderBy(F.col("amount").desc(), F.col("patron_id").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int"), "patron_id", "amount")


def top_donors(spark: SparkSession, data_dir: str, k: int = TOP_DONORS_K) -> DataFrame:
    """The k kept constituents with the largest lifetime paid totals."""
    kept = kept_records(spark, data_dir).select("patron_id").where(F.col("patron_id").isNotNull())
    totals = ops.lifetime_total(_paid(spark, data_dir))
    # A global top-k: each task keeps its own k best before one small merge.
    best = kept.join(totals, "patron_id").orderBy(F.col("total").desc(), F.col("patron_id").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("patron_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "patron_id", "total")


def donor_giving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and refunded counts, lifetime total, first and latest dated gift per kept record."""
    d = common.donations(spark, data_dir)
    status = ops.normalized_status() if "status" in d.columns else F.lit(ops.PAID_STATUS)
    rows = ops.parsed_donations(d, status.alias("status")).where(F.col("patron_id").isNotNull())
    paid = F.col("status") == F.lit(ops.PAID_STATUS)
    per_id = rows.groupBy("patron_id").agg(
        F.count(F.when(paid, 1)).alias("paid_gifts"),
        F.count(F.when(F.col("status") == "refunded", 1)).alias("refunded_gifts"),
        F.sum(F.when(paid, F.col("amount"))).cast(TOTAL_TYPE).alias("total"),
        F.min(F.when(paid, F.col("ts"))).alias("first_ts"),
        F.max(F.when(paid, F.col("ts"))).alias("latest_ts"),
    )
    kept = kept_records(spark, data_dir).select("patron_id").where(F.col("patron_id").isNotNull())
    return kept.join(per_id, "patron_id")


# -- estimates ---------------------------------------------------------------------

def approx_donation_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile paid gift per campaign from a quantile sketch."""
    p = _paid(spark, data_dir, clean_text(F.col("campaign")).alias("campaign"))
    q = p.groupBy("campaign").agg(
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy).alias("q"),
        F.count("amount").alias("n"),
    ).where(F.col("n") > 0)
    return q.select("campaign", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_donors_per_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct paying donors per gift year from a HyperLogLog++ sketch."""
    p = _paid(spark, data_dir)
    return p.groupBy(F.year("ts").alias("year")).agg(
        F.approx_count_distinct("patron_id", rsd).cast("double").alias("donors_estimate")
    ).where(F.col("year").isNotNull())
