"""Shards: a permutation of the rows, even, gapless and the same for any file order."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from benefactor.llm.sharding import assign_shards, shuffled_number
from helpers import documents


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 10, 97, 1000, 20_011])
def test_numbers_are_permuted(spark, rows):
    found = [x[0] for x in spark.range(rows).select(shuffled_number(F.col("id"), rows)).collect()]
    assert sorted(found) == list(range(rows))
    if rows > 90:
        assert sum(a == b for a, b in enumerate(found)) < 12
        assert found != [x[0] for x in spark.range(rows).select(shuffled_number(F.col("id"), rows, 3)).collect()]


def test_shards_are_even_and_repeatable(spark):
    texts = [None, "", "é", "same", "same", *(f"text {i % 40}" for i in range(196))]
    ids = [None, 3, 3, 7, 7, *(i // 2 for i in range(196))]
    df = documents(spark, texts, ids=ids)
    rows = assign_shards(df.repartition(5)).collect()
    again = assign_shards(df.withColumn("slot", F.lit("x")).repartition(2)).collect()
    assert Counter(rows) == Counter(again)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in zip(ids, texts)
    )
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s in sizes for i in range(sizes[s])}


def test_no_rows(spark):
    assert assign_shards(documents(spark, [])).count() == 0
