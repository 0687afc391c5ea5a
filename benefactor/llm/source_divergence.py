"""How the word use of a corpus's sources differs, language by language.

Each source of a language has a smoothed share for every term the language keeps; two
sources differ by the sum of their shares' differences over all those terms.  To compare
all sources, the work is dealt as a cube: a task owns one block of sources, another block
of sources, and one block of terms.  It gets the two slices of the shares it needs, adds
up the differences within its terms, and Spark sums the cells of two sources along the
terms.  So no task holds a source's whole vocabulary, nor all sources of a term.

Terms a source lacks all have one share, so only terms that occur are sent; the
difference of the two shares for absent terms is counted for all kept terms at once.
Shares are whole numbers and every sum is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.llm.words import texts_of
from benefactor.sources.storage import Stages

#: A language keeps terms found in so many of its documents.
LEAST_DOCUMENTS = 30
#: What every count is raised by before it becomes a share.
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
BLOCK_SOURCES = 64
BLOCK_TERMS = 8192
SLAB_BYTES = 4 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_IN_TERM = (_BYTES >= 0x80) | ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_FOLDED = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES | 0x20, _BYTES).astype(np.uint8)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of consecutive texts in order, and how many each text has."""
    inside = _IN_TERM[data]
    # A term starts where the byte before it is outside or belongs to another text.
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts[firsts] = inside[firsts]
    letters = _FOLDED[data[inside]]
    begins = np.flatnonzero(starts[inside])
    ends = np.append(begins, len(letters)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    counts = np.diff(np.concatenate(([0], np.cumsum(starts)))[offsets])
    return terms.dictionary_encode(), counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source, for some megabytes of texts."""
    for batch in batches:
        data, offsets = texts_of(batch.column("text"))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLAB_BYTES, "right")) - 1)
            part = batch.slice(row, stop - row)
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            names = {}
            group = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in groups.to_pylist()])
            terms, counts = _terms(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
            size = max(len(terms.dictionary), 1)
            codes = terms.indices.to_numpy().astype(np.int64)
            documents, times = np.unique(np.repeat(np.arange(len(part)), counts) * size + codes, return_counts=True)
            keys, at = np.unique(group[documents // size] * size + documents % size, return_inverse=True)
            langs, sources = zip(*names)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(langs).take(pa.array(keys // size)),
                    pa.array(sources).take(pa.array(keys // size)),
                    terms.dictionary.cast(pa.binary()).cast(pa.string()).take(pa.array(keys % size)),
                    pa.array(np.bincount(at, times, len(keys)).astype(np.int64)),
                    pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64)),
                ],
                ["lang", "source", "term", "times", "documents"],
            )
            row = stop


def share(times: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term counted ``times`` of ``total``, in billionths and at least 1.

    Null for a language that keeps no ``terms``.
    """
    raised = (times.cast("decimal(20,0)") + SMOOTHING) * UNIT
    whole = total.cast("decimal(20,0)") + terms.cast("decimal(20,0)") * SMOOTHING
    return F.call_function("div", raised, F.when(terms > 0, whole)) + 1


def _compare(table: pa.Table) -> pa.Table:
    """Differences between two blocks of sources over one block of terms, for each pair.

    A term that two sources lack adds the difference of their ``absent`` shares.  That is
    added for all ``kept`` terms at once, which one block of terms does, and taken off
    here for the terms that occur.
    """
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    # In order of name: every block of terms must call a pair alike, whatever order its rows come in.
    names = table.column("source").unique().sort()
    source = pc.index_in(table.column("source"), names).to_numpy()
    terms = table.column("term").combine_chunks().dictionary_encode()
    of = terms.indices.fill_null(-1).to_numpy()
    columns = {name: table.column(name).to_numpy() for name in ("block", "above", "absent", "kept")}
    blocks, absent, kept = np.zeros((3, len(names)), dtype=np.int64)
    marker = of < 0
    blocks[source], absent[source], kept[source[marker]] = columns["block"], columns["absent"], columns["kept"][marker]
    above = np.zeros((len(blocks), len(terms.dictionary)), dtype=np.int64)
    above[source[~marker], of[~marker]] = columns["above"][~marker]

    pairs, sums = [], []
    second = np.flatnonzero(blocks == j)
    for a in np.flatnonzero(blocks == i):
        others = second[second > a] if i == j else second
        apart = absent[a] - absent[others]
        total = np.abs(above[a] - above[others] + apart[:, None]).sum(axis=1)
        sums.append(total + np.abs(apart) * (kept[a] - above.shape[1]))
        pairs.append(np.stack((np.full(len(others), a), others)))
    left, right = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
    column = [names.take(pa.array(side)) for side in (left, right)]
    return pa.table([*column, pa.array(np.concatenate(sums or [left]))], ["source", "item", "value"])


def _pairs(shares: DataFrame, sources: DataFrame, stages: Stages) -> DataFrame:
    """The difference of each two sources of a language, from cells of sources and terms."""
    dealt = sources.withColumns(
        {
            "block": F.pmod(F.xxhash64("source"), F.ceil(F.col("sources") / BLOCK_SOURCES)).cast("int"),
            "blocks": F.ceil(F.col("sources") / BLOCK_SOURCES).cast("int"),
            "parts": F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("int"),
        }
    )
    dealt = stages.keep(dealt, "dealt")
    # Every cell knows all its sources, also those without any of its terms.
    markers = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "lang", "source", "part", "block", "blocks", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("above"),
        "absent", F.when(F.col("part") == 0, F.col("terms")).otherwise(0).alias("kept"),
    )
    found = shares.join(dealt.select("lang", "source", "block", "blocks", "parts"), ["lang", "source"]).select(
        "lang", "source", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part"), "block", "blocks", "term",
        (F.col("share") - F.col("absent")).alias("above"), "absent", F.lit(0).cast("long").alias("kept"),
    )
    cells = markers.unionByName(found).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("blocks", "other")
    compared = cells.groupBy("lang", "i", "j", "part").applyInArrow(_with_lang, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _with_lang(table: pa.Table) -> pa.Table:
    found = _compare(table)
    return found.add_column(0, "lang", pa.repeat(table.column("lang")[0], len(found)))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language by their terms.

    Takes ``text``, ``lang`` and ``source``; nulls count as empty.  A term is a run of letters or
    characters beyond ASCII, with A-Z folded.  Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (from 1 by falling value, then by item):

    * ``part`` "pair": the summed difference to each other source of the language;
    * ``part`` "term": the 50 terms whose share in the source exceeds the language's most.

    Sources without kept terms are compared too; in a language that keeps no terms all
    differences are 0.  Repeated rows count each time.  An empty table gives no rows.
    """
    stages = Stages(docs.sparkSession, "source-divergence")
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    texts = docs.select("text", *names)
    counts = texts.mapInArrow(_count, "lang string, source string, term string, times long, documents long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    counts = stages.keep(counts, "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("times").alias("all_times"), F.sum("documents").alias("documents"))
    kept = stages.keep(kept.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept")
    held = stages.keep(counts.drop("documents").join(kept, ["lang", "term"]), "held")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_times").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sources = docs.select(*names).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "terms", "lang_total"])
    sizes = docs.select(*names).distinct().groupBy("lang").agg(F.count("*").alias("sources"))
    absent = F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0))
    sources = stages.keep(sources.join(sizes, "lang").withColumn("absent", absent), "sources")
    shares = held.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "absent",
        share(F.col("times"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("all_times"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    shares = stages.keep(shares, "shares")

    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = _pairs(shares, sources.drop("total", "lang_total"), stages).select("lang", both.alias("p"), "value")
    pairs = pairs.select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    terms = terms.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(first)).unionByName(terms)


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all ``documents`` differ, and their most typical terms."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
