"""Inputs shared by the jobs: export tables and the mapping in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefactor.operators.tags import TagRenamer
from benefactor.sources.storage import path_exists, work_dir
from benefactor.sources.tables import read_table, table_path
from benefactor.sources.tag_mapping import resolve_tag_mapping

SNAPSHOT_SCHEMA = "snapshot_id long, taken_at timestamp, body string"
FEED_SCHEMA = "feed_pos long, name string, mapped_name string"


def constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "constituents")


def emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "constituent_emails")


def donations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "donations")


def mapping_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resolved tag mapping; a feed fallback is saved as a new snapshot.

    Snapshots saved by earlier runs count like those of the table.  A missing
    table is an empty one, so without any source all tags keep their names.
    """
    saved = work_dir(spark, "mapping_snapshots", table_path(data_dir, "mapping_snapshots"))
    snapshots = _table_or_empty(spark, data_dir, "mapping_snapshots", SNAPSHOT_SCHEMA)
    if path_exists(spark, saved):
        earlier = spark.read.schema(SNAPSHOT_SCHEMA).option("recursiveFileLookup", "true").parquet(saved)
        snapshots = snapshots.select(*earlier.columns).unionByName(earlier)
    feed_exists = path_exists(spark, table_path(data_dir, "tag_mappings"))
    feed = _table_or_empty(spark, data_dir, "tag_mappings", FEED_SCHEMA)
    return resolve_tag_mapping(snapshots, feed, save_to=saved if feed_exists else None)


def _table_or_empty(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    if path_exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], schema)


def renamer(spark: SparkSession, data_dir: str) -> TagRenamer:
    return TagRenamer(mapping_in_force(spark, data_dir))
