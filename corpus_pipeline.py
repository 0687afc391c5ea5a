"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept:

1. quality rules: documents that a rule rejects go;
2. near duplicates: of each group the document with the smallest id stays;
3. personal data: e-mail and IP addresses, card and phone numbers are masked;
4. mixing: documents are drawn so that sources, languages and topics have their shares;
5. packing: what is left is tokenized and placed in sequences of 2048 tokens.

Stages 1 to 4 return the columns of ``documents``, the last one a row per packed
piece.  All take empty tables and repeated rows, as their operators do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefactor.llm.mixing import draw_mixture
from benefactor.llm.near_duplicates import drop_near_duplicates
from benefactor.llm.packing import pack_documents
from benefactor.llm.personal_data import mask_personal_data
from benefactor.llm.quality_rules import drop_poor_documents
from benefactor.sources.storage import Stages, temporary_tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_poor_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return draw_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_people),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again.

    Only the last one's table remains: what earlier stages wrote, texts with personal
    data among it, is removed as soon as the next stage has its result.
    """
    tables = Stages(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with temporary_tables():
            docs = tables.renew(stage(spark, docs, sf_dir), "documents")
    return docs
