"""Every past version of each constituent's record, with the dates it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.operators.records import IMPORT_COLUMNS
from benefactor.plans import common
from benefactor.plans.onboarding import merge_layers
from benefactor.sources.storage import path_exists, work_dir
from benefactor.sources.tables import table_path

FIELDS = tuple(c for c in IMPORT_COLUMNS if c != "patron_id")
VERSIONS = (
    "patron_id string, version int, valid_from date, valid_to date, " + ", ".join(f"{c} string" for c in FIELDS) + ", revision int"
)


def versions_of(observed: DataFrame) -> DataFrame:
    """Turn what each ``batch`` says about an ID into versions that follow each other without gaps.

    A record equal to that of the ID's batch before adds no version.
    """
    by_date = Window.partitionBy("patron_id").orderBy("batch")
    record = F.struct(*FIELDS)
    compared = observed.select("*", F.lag(record).over(by_date).alias("_before"), F.row_number().over(by_date).alias("_n"))
    starts = compared.where((F.col("_n") == 1) | ~F.col("_before").eqNullSafe(record))
    return starts.select(
        "patron_id",
        F.row_number().over(by_date).alias("version"),
        F.col("batch").alias("valid_from"),
        F.lead("batch").over(by_date).alias("valid_to"),
        *FIELDS,
    )


def merge_history(constituents: DataFrame, state_dir: str) -> DataFrame:
    """Merge export batches into the history under ``state_dir`` and return all of it.

    Batches may come in any order, one by one or together, and again: a late one opens and
    closes versions between those already there, and one merged before changes nothing.
    Only the IDs of new or corrected batches are worked out again.  Their versions are written
    as a new revision beside the earlier ones, and reading takes each ID's last revision.
    """
    spark = constituents.sparkSession
    path = f"{state_dir}/versions"

    def stored() -> DataFrame:
        return spark.read.schema(VERSIONS).parquet(path)

    def revise(layers: DataFrame, touched: DataFrame) -> None:
        last = stored().agg(F.max("revision")).first()[0] if path_exists(spark, path) else None
        touched = touched.where(F.col("patron_id").isNotNull())
        versions = versions_of(layers.join(touched, "patron_id", "left_semi"))
        # An ID that a corrected batch no longer has is left with a revision without versions.
        revised = touched.join(versions, "patron_id", "left").withColumn("revision", F.lit((last or 0) + 1))
        revised.write.mode("append").partitionBy("revision").parquet(path)

    merge_layers(constituents, state_dir, derive=revise)
    last = stored().groupBy("patron_id").agg(F.max("revision").alias("revision"))
    return stored().join(last, ["patron_id", "revision"]).where(F.col("version").isNotNull()).drop("revision")


def constituent_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The history of all constituents, brought up to date with the export's batches."""
    if state_dir is None:
        state_dir = work_dir(spark, "constituent_history", table_path(data_dir, "constituents"))
    return merge_history(common.constituents(spark, data_dir), state_dir)
