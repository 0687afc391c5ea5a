"""Running totals that don't need all rows of a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefactor.functions.money import TOTAL_TYPE
from benefactor.sources.storage import Stages


def running_totals(rows: DataFrame, key: str, order: list[str], amount: str, stages: Stages) -> DataFrame:
    """Adds ``line`` (from 1) and ``running_total`` of ``amount`` within each ``key``, by ``order``.

    Rows are dealt into ranges of key and order, so a key with most of all rows lies in many
    ranges.  Each range numbers and adds up its own rows; what earlier ranges of the same
    key hold, a row per key and range, is then added.  ``order`` must be unique within a key.
    """
    ranged = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    ranged = stages.keep(ranged, "ranges")
    sums = ranged.groupBy(key, "_range").agg(F.count("*").alias("_lines"), F.sum(amount).cast(TOTAL_TYPE).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stages.keep(
        sums.select(
            key,
            "_range",
            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines"),
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(TOTAL_TYPE).alias("_sum"),
        ),
        "offsets",
    )
    own = Window.partitionBy(key, "_range").orderBy(*order)
    counted = ranged.withColumns(
        {
            "line": F.row_number().over(own).cast("long"),
            "running_total": F.sum(amount).over(own.rowsBetween(Window.unboundedPreceding, 0)).cast(TOTAL_TYPE),
        }
    )
    return (
        counted.join(offsets, [key, "_range"])
        .withColumn("line", F.col("line") + F.col("_lines"))
        .withColumn("running_total", (F.col("running_total") + F.col("_sum")).cast(TOTAL_TYPE))
        .drop("_range", "_lines", "_sum")
    )
