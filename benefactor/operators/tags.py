"""Tag lists through the mapping, (ID, tag) pairs and the tag report.

The mapping is a small dictionary of tag names.  When it has at most
``max_inline`` entries (checked by counting, never assumed) it is inlined as
a constant ``map`` literal, and renaming is a JVM expression on each row's
list.  A larger mapping is joined to the distinct lists instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefactor.functions.tags import dedupe_tags, map_tags_with, split_tags
from benefactor.functions.text import clean_text
from benefactor.sources.storage import Stages

DEFAULT_MAX_INLINE = 1000


class TagRenamer:
    """Applies one resolved mapping (``name``, ``mapped_name``) to tag lists."""

    def __init__(self, mapping: DataFrame, max_inline: int = DEFAULT_MAX_INLINE):
        self.mapping = mapping.select("name", "mapped_name")
        rows = self.mapping.limit(max_inline + 1).collect()
        self.inline = len(rows) <= max_inline
        if self.inline:
            keys = [r["name"] for r in rows]
            values = [r["mapped_name"] for r in rows]
            self.map_literal: Column | None = F.map_from_arrays(
                F.array(*[F.lit(k) for k in keys]).cast("array<string>"),
                F.array(*[F.lit(v) for v in values]).cast("array<string>"),
            )
        else:
            self.map_literal = None

    # -- row level ------------------------------------------------------------
    def map_lists(self, df: DataFrame, tags: str = "tags") -> DataFrame:
        """Replace column ``tags`` (array) by its renamed list, order and repeats kept.

        A mapping too large to inline is joined to the distinct lists, and these to
        the rows by their contents, so no row needs a number.  The renamed lists are
        written first: the join can then split a list that very many rows have.
        """
        if self.inline:
            return df.withColumn(tags, map_tags_with(F.col(tags), self.map_literal))
        exploded = df.select(F.col(tags).alias("_list")).distinct().select("_list", F.posexplode("_list").alias("_pos", "_tag"))
        renamed = exploded.join(self.mapping.withColumnRenamed("name", "_tag"), "_tag", "left")
        pieces = F.collect_list(F.struct("_pos", F.coalesce("mapped_name", "_tag").alias("_tag")))
        lists = renamed.groupBy("_list").agg(F.transform(F.array_sort(pieces), lambda s: s["_tag"]).alias("_mapped"))
        lists = Stages(df.sparkSession, "renamed-tags").keep(lists, "lists")
        joined = df.withColumn("_list", F.col(tags)).join(lists, "_list", "left")
        return joined.withColumn(tags, F.coalesce("_mapped", tags)).drop("_list", "_mapped")

    # -- pair level -----------------------------------------------------------
    def map_pairs(self, pairs: DataFrame, tag: str = "tag") -> DataFrame:
        """Rename column ``tag`` of exploded rows (no regrouping needed)."""
        if self.inline:
            return pairs.withColumn(
                tag, F.coalesce(F.try_element_at(self.map_literal, F.col(tag)), F.col(tag))
            )
        m = self.mapping.withColumnRenamed("name", tag)
        return pairs.join(m, tag, "left").withColumn(
            tag, F.coalesce("mapped_name", tag)
        ).drop("mapped_name")


def final_tag_lists(constituents: DataFrame, renamer: TagRenamer) -> DataFrame:
    """``source_row``, cleaned ``patron_id`` and the final (renamed, deduped) tag list."""
    base = constituents.select(
        "source_row",
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        split_tags(F.col("tags")).alias("tags"),
    )
    mapped = renamer.map_lists(base, "tags")
    return mapped.withColumn("tags", dedupe_tags(F.col("tags")))


def tag_pairs(constituents: DataFrame, renamer: TagRenamer) -> DataFrame:
    """Distinct (patron_id, final tag) pairs over every export row, null IDs dropped.

    Renaming then deduplicating within a row and taking distinct pairs across
    rows give the same pairs as renaming exploded tags and taking distinct
    pairs, so no per-row regrouping is needed.
    """
    raw = constituents.select(
        clean_text(F.col("patron_id").cast("string")).alias("patron_id"),
        F.explode(split_tags(F.col("tags"))).alias("tag"),
    ).where(F.col("patron_id").isNotNull())
    renamed = renamer.map_pairs(raw, "tag").where(F.col("tag") != F.lit(""))
    return renamed.distinct()


def tag_counts(pairs: DataFrame) -> DataFrame:
    """Distinct IDs per tag from distinct pairs, count descending then name."""
    return (
        pairs.groupBy("tag")
        .agg(F.count(F.lit(1)).alias("cb_tag_count"))
        .select(F.col("tag").alias("cb_tag_name"), "cb_tag_count")
        .orderBy(F.col("cb_tag_count").desc(), F.col("cb_tag_name").asc())
    )
