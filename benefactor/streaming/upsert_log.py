"""A keyed result table maintained by micro-batches, merged on read.

Every micro-batch writes its changed rows to its own ``epoch=<id>`` folder
(overwriting that folder if the batch is replayed after a failure, so writes
are idempotent).  The current table holds, per key, the row of the latest
epoch.  Writes cost only the changed keys; reads do one grouped
aggregation.  ``compact`` writes the merged table as a snapshot, after which
reads take that and the later epochs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.sources.storage import path_exists


class UpsertLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._snapshots = f"{self.path}-compacted"

    def write_batch(self, changed: DataFrame, epoch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch_id)}")

    def current(self, spark: SparkSession, schema: str | None = None) -> DataFrame | None:
        """The merged table, or None when no batch was written yet."""
        if not path_exists(spark, self.path):
            return None
        log = spark.read.parquet(self.path)
        if path_exists(spark, self._snapshots):
            snapshots = spark.read.parquet(self._snapshots)
            newest = snapshots.agg(F.max("epoch")).first()[0]
            log = log.where(F.col("epoch") > newest).unionByName(snapshots.where(F.col("epoch") == newest))
        values = [c for c in log.columns if c not in self.keys and c != "epoch"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), "epoch").alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact_if_long(self, spark: SparkSession, batches: int = 20) -> None:
        """Compact once so many batches were written since the last time."""
        if path_exists(spark, self.path):
            epochs = spark.read.parquet(self.path).select("epoch").distinct()
            if path_exists(spark, self._snapshots):
                epochs = epochs.where(F.col("epoch") > spark.read.parquet(self._snapshots).agg(F.max("epoch")).first()[0])
            if epochs.count() >= batches:
                self.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Save the merged table as of the newest epoch (call between runs)."""
        if not path_exists(spark, self.path):
            return
        newest = spark.read.parquet(self.path).agg(F.max("epoch")).first()[0]
        merged = self.current(spark).withColumn("epoch", F.lit(newest))
        done = path_exists(spark, f"{self._snapshots}/epoch={newest}")
        if not done:
            merged.write.mode("append").partitionBy("epoch").parquet(self._snapshots)
