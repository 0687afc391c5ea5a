"""Export tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefactor.sources.storage import stored_bytes

TABLE_NAMES = (
    "constituents",
    "constituent_emails",
    "constituent_addresses",
    "donations",
    "tag_mappings",
    "mapping_snapshots",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Least bytes of a table worth one parsing task of their own when spreading.
MIN_SPREAD_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one export table.  Column pruning and filters reach the Parquet scan.

    With ``spread``, a table whose files scan into fewer partitions than the
    session has cores (a few large row groups) is spread round-robin over
    one task per ``MIN_SPREAD_BYTES`` of data, at most one per core, so
    parsing is not left to one or two tasks.  Small tables (a mapping, a
    snapshot list) stay as they are, and a large table of many files
    already has enough partitions and is read as it is.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
        if current < cores:
            wanted = min(cores, stored_bytes(spark, path) // MIN_SPREAD_BYTES)
            if wanted > current:
                df = df.repartition(wanted)
    return df
