"""Shuffled shards whose every place can be computed.

Rows get global numbers in order of their id, and a Feistel network permutes
the numbers.  The network works on pairs (left, right) of a grid just larger
than the table; a number that lands outside the table is sent through again
until it lands inside ("cycle walking"), so the whole is a permutation of the
table's own numbers.  The shard is the new number modulo the shards, the slot
what remains: shard sizes differ by one row at most, and anyone who knows the
number of a row, the row count and the seed can tell its place, or read a shard
in shuffled order, without a lookup table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.sources.storage import Stages

SHARDS = 8
SEED = 17
ROUNDS = 6
#: The grid has at most 2 * sqrt(rows) + 1 numbers outside the table.  Up to 900 rows
#: that is less than this many steps; beyond, each step leads outside again with a
#: chance under 7 %, so so many steps in a row don't happen in any table.
MOST_STEPS = 64


def _permuted(number: Column, rows: int, seed: int) -> Column:
    """One pass of the network over the grid."""
    height = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    width = max(1, -(-rows // height))
    left, right = F.floor(number / F.lit(width)).cast("long"), F.pmod(number, F.lit(width))
    pair = F.struct(left.alias("a"), right.alias("b"))

    def step(x: Column, i: Column) -> Column:
        a = F.pmod(x["a"] + F.pmod(F.xxhash64(x["b"], i, F.lit(seed)), F.lit(height)), F.lit(height))
        b = F.pmod(x["b"] + F.pmod(F.xxhash64(a, i, F.lit(~seed)), F.lit(width)), F.lit(width))
        return F.struct(a.alias("a"), b.alias("b"))

    rounds = F.array(*(F.lit(i) for i in range(ROUNDS // 2)))
    return F.aggregate(rounds, pair, step, lambda x: x["a"] * width + x["b"])


def shuffled_number(number: Column, rows: int, seed: int = SEED) -> Column:
    """The new number of row ``number`` (0 to ``rows`` - 1) in the shuffled table."""
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_STEPS)),
        _permuted(number, rows, seed),
        lambda x, _: F.when(x < rows, x).otherwise(_permuted(x, rows, seed)),
    )
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("cycle walking did not end")))


def numbered(df: DataFrame, order: list[str], stages: Stages) -> DataFrame:
    """``df`` with ``row_number``, from 0 without gaps, in the given order.

    Rows are dealt out by ranges of the order; each range is numbered on its own
    and starts where the ones before it end.  Rows equal in the whole order may
    be split between ranges, so one that repeats very often does no harm.
    """
    tied = stages.keep(df.withColumn("_tie", F.monotonically_increasing_id()), "tied")
    ranges = tied.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie")
    placed = stages.keep(ranges.drop("_tie").withColumn("_place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    return (
        placed.withColumn("_part", part)
        .join(starts, "_part")
        .withColumn("row_number", F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_place")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """A shard and a slot in it for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one for its end),
    ``text_crc32``, ``row_number``, ``shard`` and ``slot`` (from 0 without gaps).
    A null text has no bytes; null ids come first; equal ids follow their size and
    checksum, and rows alike in all three are interchangeable.  The result
    depends on the rows only, not on their order or files.  Other columns are
    ignored; an empty table gives no rows.
    """
    stages = Stages(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rows = stages.keep(numbered(sized, ["doc_id", "size", "text_crc32"], stages), "numbered")
    shuffled = rows.withColumn("place", shuffled_number(F.col("row_number"), rows.count(), seed))
    return shuffled.select(
        "doc_id",
        "size",
        "text_crc32",
        "row_number",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` in eight shuffled shards with row counts at most one apart."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
