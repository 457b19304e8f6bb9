"""Preparation of a text corpus in stages, from raw documents to vocabulary pieces.

Each stage takes the documents that the one before it kept. All but the last
return them with all their columns, whatever these are named or hold.

Null texts count as empty, and very long ones are read whole. Of equal texts, null and empty
ones included, the largest doc_id stays; of similar texts, the smallest. Documents of no
source are mixed by what their texts resemble. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog.llm import exact_dedup, groups, ngram_join, piece_codec, source_mix, toxicity
from tunelog.plans.tables import materialize, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return groups.without(docs, exact_dedup.equal_texts(docs).where("not kept"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by shared word runs."""
    return groups.without(docs, ngram_join.similar_documents(docs).where(F.col("doc_id") != F.col("component_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix that gives sources their target weights, each once however often it is repeated there."""
    return groups.without(docs, source_mix.mixing_rates(docs).where("not kept"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document."""
    return piece_codec.encode_texts(docs, piece_codec.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
