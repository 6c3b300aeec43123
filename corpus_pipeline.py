"""From raw documents to training tokens, in five stages.

Quality rules reject junk, exact and near duplicates are reduced to one document each, the
sources are mixed to their target weights, and the mix is encoded to token ids. Each stage is
written as Parquet and read again, so a failed run loses one stage at most and no plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.llm.bpe import encoded, tokenizer_file
from corvid.llm.exact_dedup import distinct_texts
from corvid.llm.mixing import mixed
from corvid.llm.quality_rules import passing, trusted_ids
from corvid.llm.simhash import without_near_duplicates
from corvid.session import fresh_dir
from corvid.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing(docs, trusted_ids(spark, data_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per text."""
    return distinct_texts(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document per group of near copies."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights take them."""
    return mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Document ids with token ids."""
    return encoded(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that come out of all stages; an empty table runs through."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
