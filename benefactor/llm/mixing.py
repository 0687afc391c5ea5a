"""Sampling a corpus to target shares of sources, languages and topics.

Token counts of the (source, language, topic) cells are raked: scaled until each source,
then each language, then each topic has its target total, and again until all hold at
once (iterative proportional fitting).  No cell can give more than it has, so a cell
that is used up stays as it is, and the others of its source, language or topic make
up for it.  A document's chance to be drawn is what its cell is to give per token it has.

Without given targets, the totals are those of flattened cells: each is to give its token
count to a power, which lifts what is rare, but not more than it has.  A rare cell
is then taken whole and never lowers the chances of others.

Topics come from the texts: words are hashed into a short vector per document,
its language's mean is taken off, and k-means over all documents groups them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.llm.words import slabs
from benefactor.sources.storage import Stages

TOPICS = 8
DIMENSIONS = 32
MARGINS = ("source", "lang", "topic")
#: Cells weigh their token count to this power, which lifts what is rare.
FLATTENING = 0.85
#: How far a total may be from its target, as a part of it.
TOLERANCE = 0.005
MOST_SWEEPS = 60
#: If the cells can't meet the targets with all their tokens, a sample this much smaller is tried.
STEP_DOWN = 0.7
SEED = 29


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and hashed word vector of each text."""
    for batch in batches:
        row = 0
        for slab in slabs(batch.column("text")):
            words = np.diff(slab.first)
            hashes = slab.hashes(lower=True).view(np.uint8).reshape(-1, 8)[:, : DIMENSIONS // 8]
            ones = np.zeros((len(words), DIMENSIONS))
            some = words > 0
            if some.any():
                bits = np.unpackbits(np.ascontiguousarray(hashes), axis=1)
                ones[some] = np.add.reduceat(bits, slab.first[:-1][some], axis=0, dtype=np.int64)
            vectors = (2 * ones - words[:, None]) / np.sqrt(np.maximum(words, 1))[:, None]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(row, len(words)) for c in ("key", "doc_id", "source", "lang")),
                    pa.array(words, pa.int64()),
                    pa.array(list(vectors.astype(np.float64)), pa.list_(pa.float64())),
                ],
                ["key", "doc_id", "source", "lang", "tokens", "vector"],
            )
            row += len(words)


def row_key() -> Column:
    """The document's id, or for a row without one a hash of what it holds."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", "source", "lang"))


def with_topics(docs: DataFrame, topics: int, stages: Stages) -> DataFrame:
    """``key``, ``doc_id``, ``source``, ``lang``, ``topic`` and ``tokens`` (words) of each row."""
    columns = ["key", "doc_id", "source", "lang"]
    texts = docs.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        "text",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")),
    )
    described = stages.keep(
        texts.mapInArrow(_describe, "key long, doc_id long, source string, lang string, tokens long, vector array<double>"),
        "described",
    )
    means = described.groupBy("lang").agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col("vector")))).alias("mean")
    )
    rest = F.zip_with("vector", "mean", lambda x, m: x - m)
    means = stages.keep(means, "means")
    centred = described.join(means, "lang").withColumn("features", array_to_vector(rest))
    # Equal vectors are one point with a weight: k-means starts from different points.
    points = described.groupBy("lang", "vector").agg(F.count("*").alias("copies"))
    points = points.join(means, "lang")
    points = stages.keep(points.select(rest.alias("point"), "copies"), "points")
    points = points.groupBy("point").agg(F.sum("copies").alias("copies"))
    groups = min(topics, points.limit(topics).count())
    if groups < 2:
        return centred.select(*columns, F.lit(0).alias("topic"), "tokens")
    model = KMeans(k=groups, seed=SEED, maxIter=8, initMode="random", predictionCol="topic", weightCol="copies")
    model = model.fit(points.select(array_to_vector("point").alias("features"), F.col("copies").cast("double")))
    return stages.keep(model.transform(centred).select(*columns, "topic", "tokens"), "topics")


def flattened(cells: DataFrame, power: float = FLATTENING) -> DataFrame:
    """``cells`` with ``weight``: token counts to a power, scaled to the same total."""
    sums = cells.agg(F.sum("tokens"), F.sum(F.pow("tokens", F.lit(power)))).first()
    return cells.withColumn("weight", F.pow("tokens", F.lit(power)) * ((sums[0] or 0) / (sums[1] or 1)))


def _sweep(cells: DataFrame, margin: str, target: DataFrame) -> DataFrame:
    """``weight`` scaled to the ``wanted`` total of each value of ``margin``, up to each cell's ``most``.

    To raise a total, only cells that are not used up are scaled.
    """
    used_up = F.col("weight") >= F.col("most")
    sums = cells.groupBy(margin).agg(F.sum("weight").alias("now"), F.sum(F.when(used_up, F.col("weight")).otherwise(0)).alias("full"))
    sums = sums.join(target, margin, "left").select(
        margin,
        "now",
        F.coalesce("wanted", F.lit(0.0)).alias("wanted"),
        F.coalesce(F.try_divide(F.col("wanted") - F.col("full"), F.col("now") - F.col("full")), F.lit(1.0)).alias("up"),
        F.coalesce(F.try_divide("wanted", "now"), F.lit(0.0)).alias("down"),
    )
    raised = F.when(used_up, F.col("weight")).otherwise(F.least("most", F.col("weight") * F.col("up")))
    weight = F.when(F.col("wanted") > F.col("now"), raised).otherwise(F.col("weight") * F.col("down"))
    return cells.join(sums, margin).withColumn("weight", weight).drop("now", "wanted", "up", "down")


def _fit(cells: DataFrame, wanted: dict[str, DataFrame], stages: Stages) -> tuple[DataFrame, bool]:
    """``cells`` with ``weight`` scaled to all ``wanted`` totals, and whether they hold."""
    for _ in range(MOST_SWEEPS):
        for margin, target in wanted.items():
            cells = _sweep(cells, margin, target)
        cells = stages.renew(cells, "sweep")
        errors = [
            cells.groupBy(margin)
            .agg(F.sum("weight").alias("now"))
            .join(target, margin)
            .select(F.abs(F.try_divide("now", "wanted") - 1).alias("error"))
            for margin, target in wanted.items()
        ]
        if (reduce(DataFrame.union, errors).agg(F.max("error")).first()[0] or 0) <= TOLERANCE:
            return cells, True
    return cells, False


def _totals(cells: DataFrame, targets: dict[str, DataFrame], total: float, stages: Stages) -> dict[str, DataFrame]:
    """What each value of a margin is to have of ``total``, by the shares of those with tokens."""
    wanted = {}
    for margin, shares in targets.items():
        present = cells.where("tokens > 0").select(margin).distinct().join(shares.where("share > 0"), margin)
        present = stages.keep(present.groupBy(margin).agg(F.sum("share").alias("share")), f"present-{margin}")
        whole = present.agg(F.sum("share")).first()[0] or 1
        wanted[margin] = stages.keep(present.select(margin, (F.col("share") * total / whole).alias("wanted")), margin)
    return wanted


def rake(cells: DataFrame, targets: dict[str, DataFrame], stages: Stages) -> DataFrame:
    """``cells`` with ``weight`` scaled until every margin has its target shares.

    Cells without a ``weight`` start from their tokens.  A weight may exceed the cell's tokens.

    ``targets[margin]`` holds ``margin`` and ``share``.  Shares of a margin are taken
    relative to each other; values without a share, and shares without tokens, count
    as 0.  Raises if the targets contradict each other, so that no weights meet
    them all.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    weight = F.col("weight" if "weight" in cells.columns else "tokens").cast("double")
    start = cells.withColumns({"weight": weight, "most": F.lit(float("inf"))})
    raked, fits = _fit(start, _totals(cells, targets, total, stages), stages)
    if not fits:
        raise ValueError(f"the target shares can't hold together: no fit after {MOST_SWEEPS} sweeps")
    return raked.drop("most")


def _to_targets(cells: DataFrame, targets: dict[str, DataFrame], budget: int | None, stages: Stages) -> DataFrame:
    """Tokens each cell gives, so that the sample has the given shares and is as large as can be."""
    raked = stages.keep(rake(flattened(cells), targets, stages), "raked")
    total = raked.agg(F.sum("weight")).first()[0] or 1
    per_cell = raked.where("weight > 0").agg(F.min(F.col("tokens") / F.col("weight"))).first()[0] or 1
    enough = [
        raked.groupBy(m).agg(F.try_divide(F.sum("tokens"), F.sum("weight")).alias("scale")).agg(F.min("scale")).first()[0]
        for m in targets
    ]
    scale = min([e for e in enough if e is not None] + ([] if budget is None else [budget / total]), default=1.0)
    start = raked.withColumn("most", F.col("tokens").cast("double"))
    while scale > per_cell:
        given, fits = _fit(
            start.withColumn("weight", F.least("most", F.col("weight") * scale)), _totals(cells, targets, total * scale, stages), stages
        )
        if fits:
            return given
        scale *= STEP_DOWN
    # With so small a sample no cell is used up, and the raked weights hold as they are.
    return start.withColumn("weight", F.col("weight") * min(scale, per_cell))


def _to_flattened(cells: DataFrame, budget: int | None, stages: Stages) -> DataFrame:
    """Tokens each cell gives, raked from its count to the totals of the flattened cells."""
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    part = (total if budget is None else budget) / total
    most = F.col("tokens").cast("double")
    shared = stages.keep(flattened(cells).select(*MARGINS, F.least(most, F.col("weight") * part).alias("wanted")), "flattened")
    wanted = {m: stages.keep(shared.groupBy(m).agg(F.sum("wanted").alias("wanted")), f"wanted-{m}") for m in MARGINS}
    # The flattened cells have these totals, so the counts can always be scaled to them.
    return _fit(cells.withColumns({"weight": most * min(part, 1.0), "most": most}), wanted, stages)[0]


def _mixed(docs: DataFrame, targets: dict[str, DataFrame] | None, topics: int, seed: int, budget: int | None) -> DataFrame:
    stages = Stages(docs.sparkSession, "mixing")
    placed = with_topics(docs, topics, stages)
    cells = stages.keep(placed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    given = _to_targets(cells, targets, budget, stages) if targets else _to_flattened(cells, budget, stages)
    chance = F.coalesce(F.least(F.lit(1.0), F.try_divide("weight", "tokens")), F.lit(0.0))
    chances = stages.keep(given.select(*MARGINS, chance.alias("probability")), "chances")
    draw = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / float(1 << 53)
    sampled = (draw < F.col("probability")) & (F.col("tokens") > 0)
    return placed.join(chances, list(MARGINS)).withColumn("sampled", sampled)


def mix_sources(
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    topics: int = TOPICS,
    seed: int = SEED,
    budget: int | None = None,
) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target token shares.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; a null source or language
    counts as an empty name.  ``targets`` may give shares for any of "source", "lang"
    and "topic" as tables of the value and its ``share``; they hold in the sample, which
    is made smaller where a value or cell lacks tokens, and what they leave open follows the
    flattened cells.  Without ``targets`` all three follow the flattened cells.  ``budget`` is
    the number of tokens to share out, by default all there are.

    Returns for every row ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens`` (words),
    ``probability`` and ``sampled``.  Texts without words have no weight in any share and are
    never drawn.  Rows with one ``doc_id`` and cell are drawn together; so are equal
    rows without a ``doc_id``.  An empty table gives no rows.
    """
    return _mixed(docs, targets, topics, seed, budget).select("doc_id", *MARGINS, "tokens", "probability", "sampled")


def draw_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """The drawn rows of ``docs``, unchanged; rows that share a ``doc_id`` go or stay together."""
    drawn = _mixed(docs, targets, TOPICS, SEED, None).where("sampled").select("key").distinct()
    return docs.join(drawn, row_key() == drawn["key"], "left_semi")


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` with their chance and draw under the default targets."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
