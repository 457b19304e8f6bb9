"""Corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelog.llm import (
    exact_dedup,
    fill_middle,
    language_mix,
    language_model,
    main_text,
    ngram_join,
    piece_codec,
    repeated_passages,
    secrets,
    source_mix,
    toxicity,
    vector_links,
)
from tunelog.plans.tables import table_path


def _read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return ngram_join.similar_documents(_read(spark, sf_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vector_links.near_duplicate_vectors(_read(spark, sf_dir, "embeddings"))


def equal_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return exact_dedup.equal_texts(_read(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "labels"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language of every document, and all languages that it mixes."""
    return language_mix.document_languages(_read(spark, sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document with their places in the text."""
    return secrets.secret_spans(_read(spark, sf_dir, "documents"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(_read(spark, sf_dir, "pages"))


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, and the text read back from them."""
    return piece_codec.encode_texts(_read(spark, sf_dir, "documents"), piece_codec.default_model())


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under the corpus language model."""
    return language_model.text_scores(_read(spark, sf_dir, "documents"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling rates that bring all sources to tempered weights."""
    return source_mix.mixing_rates(_read(spark, sf_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document rearranged to train filling in, and of the text rebuilt from that."""
    texts = fill_middle.fill_in_middle(_read(spark, sf_dir, "documents"))
    return texts.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix").alias("prefix_chars"),
        F.col("middle").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document belong to repeated passages, and a digest of the others."""
    kept = repeated_passages.without_repeated_passages(_read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
