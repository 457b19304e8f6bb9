"""Documents with equal text, found by sorting whole texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tunelog.plans.tables import materialize

SPLITTER = 64  # characters of a text that sampled splitters hold; comparisons use whole texts
HOT_ROWS = 256  # a text with more copies than this may be cut into parts
HOT_SHARES = 1 << 16  # and is, if it also holds more than one in so many rows


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Texts without other characters take the faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _hot_texts(texts: DataFrame) -> DataFrame:
    """Hashes of texts with very many copies, and into how many parts to cut each.

    Each holds more than one in ``HOT_SHARES`` rows, so there are fewer than that.
    """
    limit = max(HOT_ROWS, texts.count() // HOT_SHARES)
    hot = texts.groupBy("mark").agg(F.count("*").alias("n")).where(F.col("n") > limit)
    return materialize(texts.sparkSession, hot.select("mark", F.ceil(F.col("n") / limit).alias("parts")), "hot")


def equal_texts(docs: DataFrame) -> DataFrame:
    """Group documents whose whole texts are equal after lower-casing A-Z.

    Texts are range-partitioned at sampled splitters and sorted, which places
    equal ones side by side; whole neighbouring texts are compared. Texts sort by their
    first characters, then by a hash, so that splitters can part those with a common beginning.
    Only a text that a first count shows to have very many copies is cut into parts, which are
    added up afterwards. Returns ``doc_id``, ``keep_id`` (largest doc_id of
    the group), ``group_size``, ``kept`` and ``text_sha256``. Null counts as empty.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("content"))
    texts = texts.withColumn("mark", F.xxhash64("content"))
    place = texts.join(F.broadcast(_hot_texts(texts)), "mark", "left").select(
        "doc_id",
        "content",
        F.substring("content", 1, SPLITTER).alias("start"),
        "mark",
        F.pmod(F.xxhash64("doc_id"), "parts").alias("part"),
    )
    same = W.partitionBy("start", "mark", "part", "content")
    runs = (
        place.repartitionByRange("start", "mark", "part")
        .withColumn("keep_id", F.max("doc_id").over(same))
        .withColumn("group_size", F.count("*").over(same))
        .select("doc_id", "keep_id", "group_size", F.col("part").isNotNull().alias("cut"), F.sha2("content", 256).alias("text_sha256"))
    )
    runs = materialize(spark, runs, "equal-runs")
    whole = runs.where("cut").groupBy("text_sha256").agg(F.max("keep_id").alias("last"), F.count("*").alias("members"))
    keep_id = F.coalesce("last", "keep_id")
    return runs.join(F.broadcast(whole), "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("members", "group_size").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )
