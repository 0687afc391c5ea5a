"""Tag jobs: mapping resolution, renamed lists, pairs and the tag report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.tags import concat_tags as concat_expr
from benefactor.functions.tags import dedupe_tags as dedupe_expr
from benefactor.functions.tags import split_tags as split_expr
from benefactor.functions.text import clean_text
from benefactor.operators.tags import final_tag_lists, tag_counts, tag_pairs
from benefactor.plans import common
from benefactor.sources.tables import read_table
from benefactor.sources.tag_mapping import clean_feed_mapping


def scan_tag_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned mapping feed: one mapped name per trimmed tag name."""
    return clean_feed_mapping(read_table(spark, data_dir, "tag_mappings"))


def resolve_tag_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping in force (newest readable snapshot, else the cleaned feed)."""
    return common.mapping_in_force(spark, data_dir)


def map_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's split tags renamed one hop through the mapping."""
    c = common.constituents(spark, data_dir).select("source_row", split_expr(F.col("tags")).alias("tags"))
    return common.renamer(spark, data_dir).map_lists(c, "tags")


def dedupe_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's renamed tags without blanks and repeats, first-seen order."""
    return map_tags(spark, data_dir).withColumn("tags", dedupe_expr(F.col("tags")))


def concat_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's final tags as the import table's ', '-joined text."""
    return dedupe_tags(spark, data_dir).select("source_row", concat_expr(F.col("tags")).alias("tags_text"))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (row, ID, position, tag) row per final tag of each export row."""
    lists = final_tag_lists(common.constituents(spark, data_dir), common.renamer(spark, data_dir))
    return lists.select(
        "source_row", "patron_id", F.posexplode("tags").alias("pos", "tag")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def distinct_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (ID, final tag) pairs over the whole export."""
    return tag_pairs(common.constituents(spark, data_dir), common.renamer(spark, data_dir))


def tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct constituents per final tag over the raw export, by count then name."""
    return tag_counts(distinct_tag_pairs(spark, data_dir))


def approx_tag_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct constituents per final tag (HyperLogLog++, no pair shuffle).

    Pairs are not made distinct first: the sketch absorbs repeats, so the
    exploded rows go straight into one partial/final aggregation.
    """
    c = common.constituents(spark, data_dir)
    renamer = common.renamer(spark, data_dir)
    raw = c.select(
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        F.explode(split_expr(F.col("tags"))).alias("tag"),
    ).where(F.col("patron_id").isNotNull())
    renamed = renamer.map_pairs(raw, "tag").where(F.col("tag") != "")
    return renamed.groupBy(F.col("tag").alias("cb_tag_name")).agg(
        F.approx_count_distinct("patron_id", rsd).cast("double").alias("approx_count")
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct IDs carrying each unordered pair of different final tags.

    Each ID's distinct tags are sorted, and every tag is paired with those after
    it by two explodes, so pairs are streamed and never held in one row.
    """
    pairs = distinct_tag_pairs(spark, data_dir)
    per_id = pairs.groupBy("patron_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    firsts = per_id.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    combos = firsts.select("tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
    return combos.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("ids"))


def tag_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw tag is renamed, and on how many rows and IDs it occurs."""
    c = common.constituents(spark, data_dir)
    # Distinct within a row, so each row counts once per tag it carries.
    rows = c.select(
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        F.array_distinct(split_expr(F.col("tags"))).alias("tags"),
    )
    occurrences = rows.select("patron_id", F.explode("tags").alias("raw_tag"))
    usage = occurrences.groupBy("raw_tag").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("patron_id").alias("ids")
    )
    mapping = common.mapping_in_force(spark, data_dir).withColumnRenamed("name", "raw_tag")
    return usage.join(mapping, "raw_tag", "left").select(
        "raw_tag",
        F.coalesce("mapped_name", "raw_tag").alias("mapped_tag"),
        F.col("mapped_name").isNotNull().alias("mapped"),
        "rows",
        "ids",
    )

