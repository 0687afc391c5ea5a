"""Near-duplicate documents by MinHash of five-word shingles.

One-permutation hashing splits the hash range into bins and keeps the smallest
shingle hash of each, so a signature costs one pass over the shingles; an empty
bin borrows from a filled one chosen by a fixed random order of its own
("optimal densification"), which keeps bin matches unbiased for short texts.
Bins are grouped into bands, and documents that agree on a whole band share a
bucket.

All pairs of a bucket are compared, in two steps.  First each document is compared
with one centre: of all members of its buckets the one that shares the most buckets
with others.  Of texts copied with changes that is the original, or what comes
closest to it, so most groups are found with one pair per document.  Buckets whose
members are still in different groups are then compared in full: their members are
dealt into blocks, and a task takes two blocks at a time.  It first compares short
signatures, half a byte a bin, and passes on only texts that could reach the limit
with one of another group.  For these, the next task counts the common shingles of
every pair by a matrix product and returns only which groups belong together.  Documents
with equal sets are one node throughout, however many there are.

Two linked texts are missed if they share no band, or if their short signatures agree too
little.  At a similarity of 85 % the first happens twice in 10 million pairs, at 80 % once
in 7,000; the second less than once in a million pairs at any limit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.llm.words import hash_runs, mix, slabs, window_starts
from benefactor.operators.graph import component_of_edges
from benefactor.sources.storage import Stages

SHINGLE_WORDS = 5
BANDS = 48
BAND_BINS = 8
BINS = BANDS * BAND_BINS
# A block holds so many texts; a text counts as more than one if it has more shingles than TEXT_SHINGLES.
BLOCK_TEXTS = 1024
TEXT_SHINGLES = 2048
_COLUMNS_AT_ONCE = 4096
# Short signatures may fall so many standard deviations below the limit.
SLACK = 5.0

_BOUNDS = np.array([(i << 64) // BINS for i in range(BINS)], dtype=np.uint64)
_BORROW = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z folded.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    for slab in slabs(column):
        hashes = slab.hashes(lower=True)
        counts = np.diff(slab.first)
        starts, rows = window_starts(slab.first, words)
        windows = hash_runs(hashes, starts, starts + words)
        cuts = np.searchsorted(rows, np.arange(len(counts) + 1))
        for i, n in enumerate(counts):
            if n >= words:
                yield np.unique(windows[cuts[i] : cuts[i + 1]])
            else:
                yield hash_runs(hashes, slab.first[i : i + 1], slab.first[i + 1 : i + 2])[: min(n, 1)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest shingle of each bin of a non-empty sorted set, empty bins filled."""
    at = np.searchsorted(shingles, _BOUNDS)
    filled = np.diff(at, append=len(shingles)) > 0
    values = shingles[np.minimum(at, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def short_signature(values: np.ndarray) -> bytes:
    """Half a byte of each bin; those of different shingles agree once in 16 times."""
    half = (values & np.uint64(15)).astype(np.uint8)
    return (half[::2] << 4 | half[1::2]).tobytes()


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket key per band for each row of a matrix of signatures."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(values), 1))
    for column in np.moveaxis(values.reshape(-1, BANDS, BAND_BINS), 2, 0):
        keys = mix(keys ^ column) * np.uint64(0xD6E8FEB86659FD93)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            if len(s):
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                signatures.append(signature(s))
            else:
                keys.append(None)
        rest = iter(signatures)
        shorts = [None if k is None else short_signature(next(rest)) for k in keys]
        bands = band_keys(np.array(signatures, dtype=np.uint64).reshape(-1, BINS))
        filled = np.array([k is not None for k in keys], dtype=bool)
        offsets = np.concatenate(([0], np.cumsum(filled * BANDS))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                pa.array(shorts, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "bands", "short"],
        )


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The upper 48 bits of each shingle hash: two different ones agree once in 10**14."""
    for batch in batches:
        sets = [
            s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
            for s in shingle_sets(batch.column("text"))
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc", "shingles"]
        )


def _unpack_set(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    wide[:, 2:] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return wide.view(">u8").ravel().astype(np.uint64)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            left, right = batch.column("left_set"), batch.column("right_set")
            for x, y in zip(left, right):
                a, b = _unpack_set(x.as_py()), _unpack_set(y.as_py())
                both = len(np.intersect1d(a, b))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _centres(members: DataFrame, stages: Stages) -> DataFrame:
    """Each bucket's member with the most company over all its buckets."""
    company = stages.keep(members.groupBy("doc").agg(F.sum("size").alias("company")), "company")
    return (
        members.join(company, "doc")
        .groupBy("bucket")
        .agg(F.max_by("doc", "company").alias("centre"), F.max("company").alias("company"))
    )


def _first_pairs(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Each document with the one centre of its buckets that has the most company."""
    best = members.join(centres, "bucket").groupBy("doc").agg(F.max_by("centre", "company").alias("centre"))
    return best.where("doc != centre").select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()


def could_link(short: np.ndarray, sizes: np.ndarray, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of the ``others`` may have ``percent`` of common shingles with text ``one``."""
    limit = percent / 100
    small, large = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
    others, small = others[small >= limit * large], small[small >= limit * large]
    agreeing = np.count_nonzero(short[others] == short[one], axis=1) / BINS
    # Short texts fill few bins, and the others repeat them.
    deviation = np.sqrt(limit * (1 - limit) * (1 / BINS + 1 / small))
    return others[(agreeing - 1 / 16) * 16 / 15 >= limit - SLACK * deviation]


def _screen(percent: int):
    """Those of a tile's texts that may be linked with one of another group in it."""

    def run(table: pa.Table) -> pa.Table:
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        block, sizes = table.column("block").to_numpy(), table.column("n_shingles").to_numpy()
        group = table.column("component").to_numpy()
        packed = np.frombuffer(b"".join(table.column("short").to_pylist()), dtype=np.uint8).reshape(len(block), -1)
        short = np.stack((packed >> 4, packed & 15), axis=2).reshape(len(block), BINS)
        near = np.zeros(len(block), dtype=bool)
        second = np.flatnonzero(block == j)
        for one in np.flatnonzero(block == i):
            others = second[group[second] != group[one]]
            found = could_link(short, sizes, one, others[others > one] if i == j else others, percent)
            near[found] = True
            near[one] |= len(found) > 0
        return table.drop_columns(["short", "n_shingles"]).filter(pa.array(near))

    return run


def common_shingles(sets: list[np.ndarray], cut: int = 0) -> np.ndarray:
    """How many shingles the first ``cut`` sets share with each of the others; all with all if 0."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # Whole numbers are exact in single precision up to 2**24.
    kind = np.float32 if sizes.max() < 1 << 24 else np.float64
    common = np.zeros((cut or len(sets), len(sets) - cut), dtype=kind)
    for start in range(0, int(shared.sum()), _COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, (start, start + _COLUMNS_AT_ONCE)))
        has = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(shared.sum()) - start)), dtype=kind)
        has[row[part], column[part] - start] = 1
        common += has[: cut or None] @ has[cut:].T
    return common


def _compare(percent: int):
    """Links between the groups of a tile's texts, at most one for each group."""

    def run(table: pa.Table) -> pa.Table:
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        block = table.column("block").to_numpy()
        order = np.argsort(block, kind="stable")
        names, of = np.unique(table.column("component").to_numpy()[order], return_inverse=True)
        cut = int((block == i).sum()) if i != j else 0
        group = np.arange(len(names))
        if len(names) > 1 and (i == j or 0 < cut < len(order)):
            packed = table.column("shingles")
            sets = [_unpack_set(packed[int(k)].as_py()) for k in order]
            sizes = np.array([len(s) for s in sets], dtype=np.float64)
            common = common_shingles(sets, cut)
            linked = 100.0 * common >= percent * (sizes[: cut or None, None] + sizes[cut:] - common)
            linked &= of[: cut or None, None] != of[cut:]
            for row in np.flatnonzero(linked.any(axis=1)):
                near = np.unique(group[np.append(of[cut:][linked[row]], of[row])])
                if len(near) > 1:
                    group[np.isin(group, near)] = near[0]
        moved = group != np.arange(len(names))
        return pa.table({"a": names[moved], "b": names[group[moved]]})

    return run


def _links_within(placed: DataFrame, shorts: DataFrame, sets: DataFrame, percent: int, stages: Stages) -> DataFrame:
    """Links between groups, from all pairs of texts that share a bucket but no group.

    ``placed`` has ``bucket``, ``doc``, ``component`` and ``n_shingles``, ``shorts`` the short
    signature and ``n_shingles`` of each ``doc``.  Members of a
    bucket's largest group are never compared with each other, so a large group costs
    little where few others share its bucket.
    """
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / TEXT_SHINGLES)
    groups = placed.groupBy("bucket", "component").agg(
        F.sum(weight).alias("weight"), F.bit_xor(F.xxhash64("doc")).alias("x"), F.bit_xor(F.hash("doc", "doc")).alias("y")
    )
    buckets = stages.keep(groups, "bucket-groups").groupBy("bucket").agg(
        F.count("*").alias("groups"),
        F.sum("weight").alias("weight"),
        F.max(F.struct("weight", "component")).alias("main"),
        F.bit_xor("x").alias("x"),
        F.bit_xor("y").alias("y"),
    )
    # Buckets with the same members are compared once.
    buckets = buckets.where("groups > 1").groupBy("groups", "x", "y").agg(
        F.min(F.struct("bucket", "weight", "main")).alias("b")
    )
    whole = F.col("b.weight") <= BLOCK_TEXTS
    buckets = buckets.select(
        "b.bucket",
        F.col("b.main.component").alias("main"),
        F.when(whole, 0).otherwise(F.ceil(F.col("b.main.weight") / BLOCK_TEXTS)).cast("int").alias("inner"),
        F.when(whole, 1).otherwise(F.ceil((F.col("b.weight") - F.col("b.main.weight")) / BLOCK_TEXTS)).cast("int").alias("outer"),
    )
    dealt = placed.join(stages.keep(buckets, "buckets"), "bucket")
    in_main = (F.col("component") == F.col("main")) & (F.col("inner") > 0)
    spread = F.xxhash64("doc")
    dealt = dealt.select(
        "bucket",
        "doc",
        "component",
        F.when(in_main, F.pmod(spread, "inner")).otherwise(F.col("inner") + F.pmod(spread, "outer")).cast("int").alias("block"),
        F.explode(
            F.sequence(F.when(in_main, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
        ).alias("other"),
    )
    tiles = stages.keep(dealt, "tiles").join(shorts, "doc").select(
        "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "component", "doc", "n_shingles", "short",
    )
    near = tiles.groupBy("bucket", "i", "j").applyInArrow(
        _screen(percent), "bucket long, i int, j int, block int, component long, doc long"
    )
    near = stages.keep(near, "near")
    # Texts often meet in several buckets: equal tiles are compared once.
    side = F.when(F.col("block") == F.col("i"), F.col("doc")).otherwise(-F.col("doc") - 1)
    equal = near.groupBy("bucket", "i", "j").agg(
        F.count("*").alias("texts"), F.bit_xor(F.xxhash64(side)).alias("x"), F.bit_xor(F.hash(side, side)).alias("y")
    )
    equal = equal.groupBy("texts", "x", "y", F.col("i") == F.col("j")).agg(F.min(F.struct("bucket", "i", "j")).alias("t"))
    near = near.join(stages.keep(equal.select("t.*"), "different"), ["bucket", "i", "j"])
    near = near.join(sets, "doc").select("bucket", "i", "j", "block", "component", "shingles")
    return near.groupBy("bucket", "i", "j").applyInArrow(_compare(percent), "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    return (
        pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left_set")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right_set")), "b")
        .mapInArrow(_confirm(percent), "a long, b long")
    )


def _grouped(links: DataFrame, stages: Stages, name: str) -> DataFrame:
    """(``doc``, ``component``) of all documents on a link."""
    return stages.keep(component_of_edges(links, "a", "b").withColumnRenamed("node", "doc"), name)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Takes ``doc_id`` (integer) and ``text``; returns one row per input row with
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    doc_id reachable over links) and ``kept`` (true for that document).  A null,
    empty or blank text has no shingles and is linked with nothing.  Rows with
    equal text are linked, also when they repeat a doc_id.  Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stages.keep(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>, short binary"),
        "sketches",
    )
    classes = stages.keep(
        sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc")),
        "classes",
    )
    banded = (
        sketches.join(classes, ["set_key"])
        .where(F.col("doc_id") == F.col("doc"))
        .select("doc", F.explode("bands").alias("bucket"))
    )
    banded = stages.keep(banded, "banded")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = stages.keep(shared.where("size > 1"), "shared")
    members = stages.keep(banded.join(shared, "bucket").select("bucket", "doc", "size"), "members")
    # Shuffled at any size: the ids grow with the corpus, and so does what a broadcast would hold.
    near = members.select(F.col("doc").alias("doc_id")).distinct().hint("merge")
    sets = stages.keep(
        texts.join(near, "doc_id", "left_semi").mapInArrow(_pack_sets, "doc long, shingles binary"),
        "sets",
    )
    centres = stages.keep(_centres(members, stages), "centres")
    pairs = stages.keep(_first_pairs(members, centres), "pairs")
    links = stages.keep(_confirmed(pairs, sets, percent), "links")
    groups = _grouped(links, stages, "groups")

    placed = members.join(groups, "doc", "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("component")
    )
    placed = stages.keep(placed, "placed")
    apart = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    apart = stages.keep(apart.where("x < y").select("bucket"), "apart")
    placed = stages.keep(placed.join(apart, "bucket"), "placed-apart")
    found = F.max_by(F.struct("n_shingles", "short"), "n_shingles").alias("s")
    shorts = sketches.where("n_shingles > 0").select(F.col("doc_id").alias("doc"), "n_shingles", "short")
    shorts = shorts.join(placed.select("doc").distinct().hint("merge"), "doc", "left_semi").groupBy("doc").agg(found)
    shorts = stages.keep(shorts.select("doc", "s.*"), "shorts")
    placed = placed.join(shorts.drop("short"), "doc")
    links = links.unionByName(stages.keep(_links_within(placed, shorts, sets, percent, stages), "further-links"))
    stages.drop("banded", "members", "sets", "placed", "placed-apart", "tiles", "near", "shorts")
    groups = _grouped(links, stages, "all-groups")
    classes = stages.keep(
        classes.join(groups, "doc", "left").select(
            "set_key", F.coalesce("component", "doc").alias("component_id")
        ),
        "grouped",
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(classes, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The input rows without those that belong to an earlier document's group.

    Rows that share a doc_id stay or go together; they go if none of them is
    kept.  Columns are unchanged.
    """
    verdicts = near_duplicates(docs, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    dropped = verdicts.where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: links at 85 % common shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85)
