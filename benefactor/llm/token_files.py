"""Token ids of a corpus as entropy-coded files, in order of document id.

A data set of this format is a folder with two Parquet tables.  ``frequencies``
holds the table that all blocks share (``id``, ``share``).  ``documents`` has one row
per document, ordered by ``doc_id`` within and across its files:

* ``part``, ``start``: the file's number, and the ids before the document in that file;
* ``n_tokens``, ``ids_crc32``: ids of the document, and their checksum as 32-bit integers;
* ``states``, ``word_counts``: for each lane of each block, where its decoder begins
  and how many words it has, so that readers can start at any block;
* ``words``: the lanes' 32-bit words one after another;
* ``stored_crc32``: checksum of the last three.

Executors write and read all of it through Spark, so it can lie in any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benefactor.llm.ans import Coder, frequency_table
from benefactor.llm.tokens import encoder, read_tokenizer
from benefactor.sources.storage import Stages, fresh_dir

END_ID = 2
BATCH_TOKENS = 1 << 22

CODED = "n_tokens long, ids_crc32 long, states binary, word_counts binary, words binary, stored_crc32 long"


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary values that are runs of ``data``'s items."""
    ends = pa.py_buffer((offsets * data.itemsize).astype(np.int64).tobytes())
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, ends, pa.py_buffer(data.tobytes())]).cast(pa.binary())


def _joined(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """(items, items of each row) of a column of packed arrays."""
    rows = column.to_pylist()
    data = np.frombuffer(b"".join(rows), dtype=kind)
    return data, np.array([len(x) for x in rows], dtype=np.int64) // data.itemsize


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


def _tokenize(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, offsets in encoder(tokenizer).encode(batch.column("text"), end_id):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), _binary(offsets, _narrow(ids))], ["doc_id", "ids"]
                )
                row += n

    return run


def _narrow(ids: np.ndarray) -> np.ndarray:
    if len(ids) and ids.max() >= 1 << 16:
        raise ValueError("the tokenizer has ids above 65535")
    return ids.astype("<u2")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        ids, _ = _joined(batch.column("ids"), "<u2")
        counts += np.bincount(ids, minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first row, rows) of parts with about ``BATCH_TOKENS`` ids each."""
    group = np.cumsum(sizes) // BATCH_TOKENS
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield int(a), int(b - a)


def _encode(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for whole in batches:
            lengths = np.array([len(x) // 2 for x in whole.column("ids").to_pylist()], dtype=np.int64)
            for row, n in _slices(whole, lengths):
                batch = whole.slice(row, n)
                ids, sizes = _joined(batch.column("ids"), "<u2")
                states, counts, words, lanes = coder.encode(ids, sizes)
                ends, raw = _offsets(sizes), memoryview(ids.astype("<u4").view(np.uint8))
                lane_ends = _offsets(lanes)
                columns = [
                    _binary(lane_ends, states.astype("<u8")),
                    _binary(lane_ends, counts.astype("<u4")),
                    _binary(_offsets(counts)[lane_ends], words.astype("<u4")),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(sizes),
                        pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64()),
                        *columns,
                        _stored_crc32(columns),
                    ],
                    ["doc_id", "n_tokens", "ids_crc32", "states", "word_counts", "words", "stored_crc32"],
                )

    return run


def _stored_crc32(columns: list[pa.Array]) -> pa.Array:
    rows = zip(*(c.to_pylist() for c in columns))
    return pa.array([zlib.crc32(c, zlib.crc32(b, zlib.crc32(a))) for a, b, c in rows], pa.int64())


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number and the ids before each row in this task."""
    part, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = np.cumsum(batch.column("n_tokens").to_numpy()) + start
        starts = np.concatenate(([start], ends[:-1]))[: len(ends)]
        start = int(ends[-1]) if len(ends) else start
        columns = [*batch.columns, pa.array(np.full(len(ends), part), pa.int32()), pa.array(starts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "start"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    Every text gets its ids and ``end_id``; a null text is empty.  Null ids come
    first, and rows that share an id follow each other.  An empty table gives an
    empty data set.  ``tokenizer`` is a file for the tokenizers library with at
    most 65,536 ids.
    """
    stages = Stages(docs.sparkSession, "token-files")
    tokenized = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokenize(read_tokenizer(tokenizer), end_id), "doc_id long, ids binary"
    )
    ids = stages.keep(tokenized, "ids", compression="zstd")
    counts = ids.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    table = np.zeros(max((x["id"] for x in counts), default=end_id) + 1, dtype=np.int64)
    table[[x["id"] for x in counts]] = [x["n"] for x in counts]
    table = frequency_table(table if counts else np.ones(end_id + 1, dtype=np.int64))
    rows = [(i, int(n)) for i, n in enumerate(table) if n]
    docs.sparkSession.createDataFrame(rows, "id int, share int").coalesce(1).write.parquet(f"{path}/frequencies")
    coded = ids.mapInArrow(_encode(table), f"doc_id long, {CODED}").withColumn("_tie", F.monotonically_increasing_id())
    coded = stages.keep(coded, "coded", compression="none")
    stages.drop("ids")
    ordered = coded.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")
    ordered.mapInArrow(_number, f"doc_id long, {CODED}, part int, start long").write.option(
        "compression", "none"
    ).parquet(f"{path}/documents")
    stages.drop("coded")


def _decode(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for whole in batches:
            for row, n in _slices(whole, whole.column("n_tokens").to_numpy()):
                batch = whole.slice(row, n)
                stored = [batch.column(x) for x in ("states", "word_counts", "words")]
                if not _stored_crc32(stored).equals(batch.column("stored_crc32")):
                    raise ValueError("a document's stored checksum doesn't match")
                sizes = batch.column("n_tokens").to_numpy()
                (states, _), (counts, _), (words, _) = (_joined(c, k) for c, k in zip(stored, ("<u8", "<u4", "<u4")))
                ids = coder.decode(sizes, states, counts.astype(np.int64), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("start"), _binary(_offsets(sizes), ids.astype("<u4"))],
                    ["doc_id", "start", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit integers)."""
    shares = spark.read.parquet(f"{path}/frequencies").collect()
    table = np.zeros(max(x["id"] for x in shares) + 1, dtype=np.int64)
    table[[x["id"] for x in shares]] = [x["share"] for x in shares]
    rows = spark.read.parquet(f"{path}/documents")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    decoded = rows.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    return decoded.select(
        "doc_id", "start", "n_tokens", "states", "word_counts", "words", "stored_crc32"
    ).mapInArrow(_decode(table), "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files, read them back and describe each document's ids."""
    path = fresh_dir(spark, "documents-as-tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
