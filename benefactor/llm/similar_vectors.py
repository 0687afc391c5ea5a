"""Near-duplicate embeddings by int8 tile products with error bounds.

The vectors of a label are dealt into blocks, and each pair of blocks is a tile that
one task compares.  Unit vectors are rounded to int8 with a scale of their own; the
length of what rounding took off bounds how far a rounded product can lie from the
true one, for each pair.  Most pairs are thereby decided for certain, and only
those that could lie on either side of the threshold are computed in double
precision, so no link is lost or invented.

A tile returns a row per vector, never per pair: how many vectors it is linked to,
and the smallest vector of its group within the tile.  Equal vectors are compared
as one.  The work still grows with the square of a label's vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.operators.graph import component_of_edges
from benefactor.sources.storage import Stages

THRESHOLD = 0.93
BLOCK_VECTORS = 4096
_ROWS_AT_ONCE = 512


def _unit(values: np.ndarray) -> np.ndarray | None:
    """The vector at length 1, or None if it has no direction."""
    if not len(values) or not np.isfinite(values).all():
        return None
    largest = np.abs(values).max()
    if largest == 0:
        return None
    scaled = values / largest
    return scaled / np.sqrt(scaled @ scaled)


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = []
        for row in batch.column("embedding"):
            values = None if not row.is_valid else row.values.to_numpy(zero_copy_only=False)
            vectors.append(None if values is None else _unit(values.astype(np.float64)))
        packed = [None if v is None else v.astype("<f8").tobytes() for v in vectors]
        keys = [None if p is None else hashlib.blake2b(p, digest_size=16).digest() for p in packed]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())],
            ["vec_id", "label", "key", "vector"],
        )


class _Rounded:
    """Unit vectors as scaled int8 values, with the length of each rounding error."""

    def __init__(self, unit: np.ndarray):
        self.unit = unit
        self.scale = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / self.scale[:, None]).astype(np.int8)
        # Products of int8 values are exact in single precision up to 1,040 dimensions.
        self.values = whole.astype(np.float32 if unit.shape[1] <= 1040 else np.float64)
        self.error = np.linalg.norm(unit - whole * self.scale[:, None], axis=1) + 1e-6


def linked(a: _Rounded, rows: slice, b: _Rounded, threshold: float) -> np.ndarray:
    """Which of ``a``'s rows have a cosine of ``threshold`` or more with which of ``b``."""
    near = (a.values[rows] @ b.values.T) * a.scale[rows, None].astype(np.float32) * b.scale.astype(np.float32)
    error = a.error[rows, None] + (1 + a.error[rows, None]) * b.error
    links = near >= threshold + error
    x, y = np.nonzero((near >= threshold - error) & ~links)
    for i in range(0, len(x), 1 << 16):
        part = slice(i, i + (1 << 16))
        links[x[part], y[part]] = np.einsum("ij,ij->i", a.unit[rows][x[part]], b.unit[y[part]]) >= threshold
    return links


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        order = np.argsort(block, kind="stable")
        block, ids = block[order], table.column("vec").to_numpy()[order]
        copies = table.column("copies").to_numpy()[order]
        packed = table.column("vector").to_pylist()
        unit = np.frombuffer(b"".join(packed[i] for i in order), "<f8").reshape(len(ids), -1)
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        own, cut = i == j, int((block == i).sum()) if i != j else 0
        if not own and cut in (0, len(ids)):
            return table.select(["vec", "copies", "vec"]).slice(0, 0).rename_columns(["vec", "links", "root"])
        first, second = (_Rounded(unit), None) if own else (_Rounded(unit[:cut]), _Rounded(unit[cut:]))
        links, group = np.zeros(len(ids), dtype=np.int64), ids.copy()
        for start in range(0, len(first.unit), _ROWS_AT_ONCE):
            rows = slice(start, min(start + _ROWS_AT_ONCE, len(first.unit)))
            found = linked(first, rows, first if own else second, threshold)
            if own:
                found[np.arange(len(found)), np.arange(rows.start, rows.stop)] = False
            else:
                links[cut:] += copies[rows] @ found
            links[rows] += found @ copies[cut:]
            for i in np.flatnonzero(found.any(axis=1)):
                near = np.append(np.flatnonzero(found[i]) + cut, rows.start + i)
                groups = np.unique(group[near])
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
        some = links > 0
        return pa.table({"vec": ids[some], "links": links[some], "root": group[some]})

    return run


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Group ``vectors`` (``vec_id``, ``embedding``, ``label``) of one label by cosine.

    Returns per row ``vec_id``, ``n_links`` (other vectors at ``threshold`` or more),
    ``component_id`` (smallest vec_id reachable over links) and ``kept`` (true for
    that vector).  Vectors that are null, empty or zero, hold null or non-finite
    values, or have no label are linked with nothing; so are vectors of different
    lengths with each other.  Repeated rows are linked.  Other columns are ignored.
    """
    stages = Stages(vectors.sparkSession, "similar-vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    kinds = "vec_id long, label string, key binary, vector binary"
    rows = stages.keep(rows.mapInArrow(_prepare, kinds), "vectors")
    usable = F.col("key").isNotNull() & F.col("label").isNotNull()
    size = F.octet_length("vector").alias("size")
    classes = rows.where(usable).groupBy("label", "key", size).agg(
        F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    # Two different vectors may have one id, so classes are numbered.
    classes = stages.keep(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    blocks = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = classes.join(stages.keep(blocks, "blocks"), ["label", "size"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", F.col("node").alias("vec"), "copies", "vector",
    )
    found = tiles.groupBy("label", "size", "i", "j").applyInArrow(_compare(threshold), "vec long, links long, root long")
    found = stages.keep(found, "found")
    groups = stages.keep(component_of_edges(found, "vec", "root"), "groups")
    smallest = classes.join(groups, "node").groupBy("component").agg(F.min("vec").alias("smallest"))
    groups = groups.join(stages.keep(smallest, "smallest"), "component").drop("component")
    links = found.groupBy(F.col("vec").alias("node")).agg(F.sum("links").alias("links"))
    classes = stages.keep(
        classes.join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "label",
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("smallest", "vec").alias("component_id"),
        ),
        "grouped",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, ["label", "key"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``embeddings`` with one label and a cosine of 0.93 or more."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
