"""Documents packed into fixed-length training sequences with little padding.

Pieces of equal length are interchangeable, so the packing is worked out on the
count of each length, a table no longer than a sequence however large the
corpus.  Martello and Toth's reduction first fixes small sets of lengths that
provably dominate every other way to place their largest piece (such as two that
fill a sequence exactly); what is left is placed by best fit, longest first.
The pieces are then numbered within their length and read their places from
the plan, each task for its own rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.llm.tokens import encoder, read_tokenizer
from benefactor.sources.storage import Stages

SEQUENCE_TOKENS = 2048
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Bins:
    """``number`` sequences with the same contents: (length, how many) in order."""

    number: int
    contents: list[tuple[int, int]] = field(default_factory=list)


def _dominating_set(size: int, sizes: list[int], left: Counter, room: int) -> Counter | None:
    """A set with one piece of ``size`` that is at least as good as any other, if one is found.

    ``sizes`` are the lengths present, ascending.  A set is as good as another
    if the other's pieces can be grouped so that each group fits in the place of
    one of the set's own pieces.
    """

    def others(x: int) -> int:
        return left[x] - (x == size)

    gap = room - size
    smallest = []
    for x in sizes:
        smallest += [x] * min(others(x), 3 - len(smallest))
        if len(smallest) == 3:
            break
    if not smallest or smallest[0] > gap:
        return Counter([size])

    def largest(most: int, taken: int = 0) -> int | None:
        """The largest other length up to ``most``, with one piece of length ``taken`` gone."""
        i = bisect_left(sizes, most + 1) - 1
        while i >= 0 and others(sizes[i]) - (sizes[i] == taken) <= 0:
            i -= 1
        return sizes[i] if i >= 0 else None

    partner = largest(gap)
    if partner == gap or sum(smallest[:2]) > gap or len(smallest) == 1:
        return Counter([size, partner])
    if len(smallest) == 3 and sum(smallest) <= gap:
        return None
    # At most two can join.  With the largest partner taken, is the best second one
    # at least the smaller piece of every pair that fits?
    second = largest(gap - partner, partner)
    present = [x for x in sizes if others(x) > 0]
    pairs = [x for i, x in enumerate(present) if x + (x if others(x) > 1 else (present + [gap])[i + 1]) <= gap]
    if second is not None and second >= max(pairs, default=0):
        return Counter([size, partner, second])
    return None


def pack_lengths(counts: dict[int, int], room: int) -> list[Bins]:
    """Place ``counts[length]`` pieces of each length from 1 to ``room`` into few sequences."""
    left = Counter({k: n for k, n in counts.items() if n > 0})
    sizes = sorted(left)
    done: list[Bins] = []
    for size in sizes[::-1]:
        while left[size] > 0:
            fixed = _dominating_set(size, sizes, left, room)
            if fixed is None:
                break
            number = min(left[x] // n for x, n in fixed.items())
            done.append(Bins(number, sorted(fixed.items(), reverse=True)))
            for x, n in fixed.items():
                left[x] -= number * n
                if not left[x]:
                    sizes = [y for y in sizes if y != x]
    return done + _best_fit({x: left[x] for x in sizes}, room)


def _best_fit(counts: dict[int, int], room: int) -> list[Bins]:
    """Best fit, longest first; sequences that hold the same are handled together."""
    unused: dict[int, list[Bins]] = {}
    gaps: list[int] = []

    def add(bins: Bins, gap: int) -> None:
        if gap not in unused:
            unused[gap] = []
            insort(gaps, gap)
        unused[gap].append(bins)

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            at = bisect_left(gaps, size)
            gap = gaps[at] if at < len(gaps) else room
            each = min(gap // size, n)
            if at < len(gaps):
                bins = unused[gap].pop()
                if not unused[gap]:
                    del unused[gap], gaps[at]
                number = min(bins.number, n // each)
                if number < bins.number:
                    add(Bins(bins.number - number, bins.contents), gap)
                bins = Bins(number, [*bins.contents, (size, each)])
            else:
                bins = Bins(n // each, [(size, each)])
            add(bins, gap - each * size)
            n -= bins.number * each
    return [bins for found in unused.values() for bins in found]


def _places(packed: list[Bins]) -> dict[str, np.ndarray]:
    """Which pieces of a length, by their number, go where: arrays sorted by length and number."""
    rows, taken, sequence = [], Counter(), 0
    for bins in packed:
        offset = 0
        for length, each in bins.contents:
            rows.append((length, taken[length], sequence, each, offset))
            taken[length] += bins.number * each
            offset += each * length
        sequence += bins.number
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "number", "sequence", "each", "offset"), table.T))


def _cut(tokenizer: str, room: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(room + 1, dtype=np.int64)
        for batch in batches:
            row = 0
            for ids, offsets in encoder(tokenizer).encode(batch.column("text"), end_id):
                counts = np.diff(offsets)
                pieces = -(-counts // room)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * room
                length = np.minimum(counts[doc] - start, room)
                at = offsets[doc] + start
                raw = memoryview(ids.astype("<u4").view(np.uint8))
                number = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
                seen += np.bincount(length, minlength=room + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(doc + row)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(length),
                        pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at, at + length)], pa.int64()),
                        pa.array(np.full(len(doc), part), pa.int32()),
                        pa.array(number),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"],
                )
                row += len(counts)

    return run


def _place(places: dict[str, np.ndarray]):
    spread = np.int64(1) << np.int64(44)
    keys = places["length"] * spread + places["number"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.searchsorted(keys, length * spread + number, "right") - 1
            past = number - places["number"][at]
            each = places["each"][at]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")),
                    pa.array(places["sequence"][at] + past // each),
                    pa.array(places["offset"][at] + past % each * length),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """A place in some sequence for every token of ``docs`` (``doc_id``, ``text``).

    Each text becomes its ids and ``end_id``; a null text is empty.  Only longer
    documents are cut, into pieces of ``sequence_tokens``.  Returns per piece
    ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``sequence_id`` and
    ``offset`` (first token's place in the sequence, without gaps).  Repeated rows
    are packed as often as they occur; an empty table gives no rows; other
    columns are ignored.  ``tokenizer`` is a file for the tokenizers library.
    """
    stages = Stages(docs.sparkSession, "packing")
    pieces = stages.keep(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _cut(read_tokenizer(tokenizer), sequence_tokens, end_id), f"{PIECES}, part int, number long"
        ),
        "pieces",
    )
    by_part = stages.keep(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "counts")
    lengths = by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()
    places = _places(pack_lengths({x["length"]: x["n"] for x in lengths}, sequence_tokens))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return (
        pieces.join(earlier, ["length", "part"])
        .withColumn("number", F.col("number") + F.col("earlier"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "number")
        .mapInArrow(_place(places), f"{PIECES}, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
