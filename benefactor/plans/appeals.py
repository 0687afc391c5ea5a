"""Whom to ask next: donor scores and standing monthly gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.functions.money import TOTAL_TYPE
from benefactor.operators import donations as ops
from benefactor.operators.running import running_totals
from benefactor.plans import common
from benefactor.plans.sign_off import constituent_ids
from benefactor.sources.storage import Stages

SCORES = {"recency": "latest_date", "frequency": "gifts", "monetary": "total"}
GROUPS = 5
LEAST_MONTHS = 3
TASK_GIFTS = 500_000


def add_scores(donors: DataFrame, stages: Stages) -> DataFrame:
    """``donors`` with a score from 1 to 5 for each of ``SCORES``: 1 plus the fifths of all donors below.

    Equal values are counted once and then added up in ranges, so ranking needs no task that
    sees all donors.
    """
    count = donors.count()
    for score, value in SCORES.items():
        times = donors.groupBy(value).agg(F.count("*").cast(TOTAL_TYPE).alias("_times")).withColumn("_all", F.lit(0))
        ranked = running_totals(times, "_all", [value], "_times", stages)
        below = F.floor(GROUPS * (F.col("running_total") - F.col("_times")) / F.lit(count))
        donors = donors.join(stages.keep(ranked.select(value, (1 + below).cast("int").alias(score)), score), value)
    return donors


def rfm_scores(donations: DataFrame, constituents: DataFrame) -> DataFrame:
    """How recently, how often and how much each constituent gave, and their scores."""
    stages = Stages(donations.sparkSession, "donor-scores")
    gifts = ops.filter_paid(donations).where(F.col("ts").isNotNull() & F.col("amount").isNotNull()).dropDuplicates(["source_row"])
    donors = gifts.groupBy("patron_id").agg(
        F.to_date(F.max("ts")).alias("latest_date"), F.count("*").alias("gifts"), F.sum("amount").cast(TOTAL_TYPE).alias("total")
    )
    donors = stages.keep(donors.join(constituent_ids(constituents, stages), "patron_id", "left_semi"), "donors")
    return add_scores(donors, stages).select("patron_id", *SCORES.values(), *SCORES)


def donor_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every donor for targeting appeals; 5 is best."""
    return rfm_scores(common.donations(spark, data_dir), common.constituents(spark, data_dir))


def monthly_series(donations: DataFrame, constituents: DataFrame) -> DataFrame:
    """Runs of three or more months in each of which an ID gave the same amount."""
    stages = Stages(donations.sparkSession, "monthly-gifts")
    gifts = ops.filter_paid(donations).where(F.col("ts").isNotNull() & (F.col("amount") > 0) & F.col("patron_id").isNotNull())
    month = (F.year("ts") * 12 + F.month("ts") - 1).alias("month")
    months = stages.keep(gifts.select("patron_id", "amount", month), "months")
    # So many tasks that none gets more rows when there are more gifts; they keep their rows up to the finished runs.
    tasks = max(donations.sparkSession.sparkContext.defaultParallelism, months.count() // TASK_GIFTS)
    months = months.repartition(tasks, "patron_id", "amount").distinct()
    # Within a run without gaps, the month and its number grow alike.
    number = F.row_number().over(Window.partitionBy("patron_id", "amount").orderBy("month"))
    runs = months.withColumn("run", F.col("month") - number).groupBy("patron_id", "amount", "run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").alias("months")
    )
    text = lambda c: F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.col(c) % 12 + 1)
    runs = runs.where(F.col("months") >= LEAST_MONTHS).join(constituent_ids(constituents, stages), "patron_id", "left_semi")
    return runs.select(
        "patron_id", "amount", text("first").alias("first_month"), text("last").alias("last_month"), "months"
    )


def recurring_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing monthly gifts, which the export doesn't mark."""
    return monthly_series(common.donations(spark, data_dir), common.constituents(spark, data_dir))
