"""Passages of 50 words or more that an earlier document has too, taken out.

Documents are parsed against each other as in relative Lempel-Ziv coding: a text is
a row of factors, each a stretch that some reference text holds as well.  The
index holds blocks of ``BLOCK_WORDS`` words.  Which blocks of a text are indexed
depends on the words alone (of any ``CHOICES`` blocks in a row, the one with the
smallest hash), so two texts that share a passage of ``PASSAGE_WORDS`` words have
indexed the same block in it, wherever it stands.

1. Every indexed block is looked up; its reference is the earliest document with it.
2. Blocks that follow each other in the text and in the reference alike join into
   one factor, greedily.  Neighbouring blocks leave no gap, so all words of a factor
   are known to be equal, and every passage inside it is a repeat.
3. Passages that reach beyond a factor, or from one into the next, may repeat a
   third document.  They are compared by their own hashes, here and in all
   documents with the block.

The result is exact but for collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.llm.words import Slab, hash_runs, slabs, window_starts
from benefactor.sources.storage import Stages

PASSAGE_WORDS = 50
BLOCK_WORDS = 26
CHOICES = PASSAGE_WORDS - BLOCK_WORDS + 1
_PLACE_BITS = np.uint64(28)

ROW = ["doc_id", "text_key"]


def _chosen_blocks(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, first words of all passages, their rows, first word of each one's indexed block)."""
    words = slab.hashes()
    starts, rows = window_starts(slab.first, PASSAGE_WORDS)
    if not len(starts):
        return words, starts, rows, starts
    first = np.arange(len(words) - BLOCK_WORDS + 1)
    hashes = hash_runs(words, first, first + BLOCK_WORDS)
    # Among equal hashes the first place wins, in every text alike.
    low = (hashes >> _PLACE_BITS << _PLACE_BITS) | first.astype(np.uint64)
    for width in (1, 2, 4, 8):
        low = np.minimum(low[:-width], low[width:])
    low = np.minimum(low[: len(low) - CHOICES + 16], low[CHOICES - 16 :])
    return words, starts, rows, (low[starts] & np.uint64((1 << 28) - 1)).astype(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for slab in slabs(batch.column("text")):
            words, _, rows, blocks = _chosen_blocks(slab)
            blocks, at = np.unique(blocks, return_index=True)
            rows = rows[at]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(rows + row)) for c in ROW),
                    pa.array((blocks - slab.first[rows]).astype(np.int32)),
                    pa.array(hash_runs(words, blocks, blocks + BLOCK_WORDS).view(np.int64)),
                ],
                [*ROW, "place", "block"],
            )
            row += len(slab.first) - 1


def _factors(matches: DataFrame) -> DataFrame:
    """Adds to each match the factor it belongs to, as ``begin`` and ``last`` (first and last block)."""
    forwards = Window.partitionBy(*ROW).orderBy("place", "ref_place")
    backwards = Window.partitionBy(*ROW).orderBy(F.desc("place"), F.desc("ref_place"))
    step = F.col("place") - F.lag("place").over(forwards)
    follows = (
        (F.col("ref_doc") == F.lag("ref_doc").over(forwards))
        & (F.col("ref_place") - F.lag("ref_place").over(forwards) == step)
        & step.between(1, BLOCK_WORDS)
    )
    joined = matches.withColumn("follows", F.coalesce(follows, F.lit(False)))
    begin = F.max(F.when(~F.col("follows"), F.col("place"))).over(forwards)
    joined = joined.withColumn("begin", begin)
    ends = ~F.coalesce(F.lag("follows").over(backwards), F.lit(False))
    joined = joined.withColumn("ends", ends)
    return joined.withColumn("last", F.min(F.when(F.col("ends"), F.col("place"))).over(backwards))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the passages whose indexed block is at one of the row's ``places``."""
    for batch in batches:
        row, places = 0, batch.column("places")
        for slab in slabs(batch.column("text")):
            words, starts, rows, blocks = _chosen_blocks(slab)
            n = len(slab.first) - 1
            own = places.slice(row, n)
            wanted = np.asarray(own.flatten()) + np.repeat(slab.first[:-1], np.asarray(own.value_lengths()))
            found = np.isin(blocks, wanted)
            starts, rows = starts[found], rows[found]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(rows + row)) for c in ROW),
                    pa.array((starts - slab.first[rows]).astype(np.int32)),
                    pa.array(hash_runs(words, starts, starts + PASSAGE_WORDS).view(np.int64)),
                ],
                [*ROW, "start", "passage"],
            )
            row += n


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their ``spans`` (first word, end), the rest joined by single spaces."""
    for batch in batches:
        row = 0
        for slab in slabs(batch.column("text")):
            n = len(slab.first) - 1
            spans = batch.column("spans").slice(row, n)
            sizes = np.asarray(spans.value_lengths().fill_null(0), dtype=np.int64)
            pairs = spans.flatten()
            base = np.repeat(slab.first[:-1], sizes)
            change = np.zeros(len(slab.starts) + 1, dtype=np.int64)
            np.add.at(change, np.asarray(pairs.field("begin")) + base, 1)
            np.add.at(change, np.asarray(pairs.field("end")) + base, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            before = np.searchsorted(kept, slab.first)
            inside = np.zeros(len(slab.data) + 1, dtype=np.int64)
            inside[slab.starts[kept]] += 1
            inside[slab.ends[kept]] -= 1
            take = np.cumsum(inside[:-1]) > 0
            last = np.zeros(len(kept), dtype=bool)
            last[before[1:][np.diff(before) > 0] - 1] = True
            spaces = slab.ends[kept[~last]]
            data = slab.data.copy()
            data[spaces], take[spaces] = 0x20, True
            ends = np.concatenate(([0], np.cumsum(take)))[slab.offsets].astype(np.int64)
            text = pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[take].tobytes()))
            counts = np.diff(slab.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, n),
                    pa.array(counts, pa.int64()),
                    pa.array(counts - np.diff(before), pa.int64()),
                    text.cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )
            row += n


def _spans(docs: DataFrame, stages: Stages) -> DataFrame:
    """Repeated passages of each text, as ``spans`` that may overlap; texts without any have no row."""
    kinds = "doc_id long, text_key long"
    blocks = stages.keep(docs.mapInArrow(_index, f"{kinds}, place int, block long"), "blocks")
    index = blocks.groupBy("block").agg(
        F.min("doc_id").alias("ref_doc"), F.min_by("place", "doc_id").alias("ref_place"), F.max("doc_id").alias("latest")
    )
    index = stages.keep(index.where("ref_doc < latest").drop("latest"), "index")
    matches = stages.keep(blocks.join(index, "block"), "matches")
    stages.drop("blocks")
    factors = stages.keep(_factors(matches.where("ref_doc < doc_id")), "factors")
    known = factors.where(F.col("ends") & (F.col("last") - F.col("begin") >= CHOICES - 1)).select(
        *ROW, "begin", (F.col("last") + BLOCK_WORDS).alias("end")
    )
    reach = CHOICES - 1
    open_ = (F.col("place") - reach < F.col("begin")) & (F.col("begin") > 0) | (F.col("place") + reach > F.col("last"))
    unsure = stages.keep(factors.where(open_).select("block").distinct(), "unsure")
    places = matches.join(unsure, "block").groupBy(*ROW).agg(F.collect_set("place").alias("places"))
    passages = docs.join(places, ROW).mapInArrow(_passages, f"{kinds}, start int, passage long")
    passages = stages.keep(passages, "passages")
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("latest"))
    first = stages.keep(first.where("first < latest").drop("latest"), "first")
    repeats = passages.join(first, "passage").where("first < doc_id")
    repeats = repeats.select(*ROW, F.col("start").alias("begin"), (F.col("start") + PASSAGE_WORDS).alias("end"))
    spans = known.unionByName(repeats).groupBy(*ROW).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    spans = stages.keep(spans, "spans")
    stages.drop("matches", "factors", "passages")
    return spans


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take out of each text what an earlier document holds too, 50 words or more in a row.

    ``docs`` has ``doc_id`` and ``text``; earlier means a smaller ``doc_id``, and the
    texts as they came decide, not what is left of them.  Returns per row ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``: the words left, joined by single spaces.
    A null text becomes an empty one; a row without ``doc_id`` is compared with
    nothing.  Rows that share a ``doc_id`` don't repeat each other.  Other columns are
    ignored; an empty table gives no rows.
    """
    stages = Stages(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    spans = _spans(texts.where("doc_id is not null"), stages)
    return texts.join(spans, ROW, "left").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left for each of ``documents``."""
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
