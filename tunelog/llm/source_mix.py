"""Sampling rates that bring the sources of a corpus to target weights.

A document belongs to every source to some degree. A classifier learns from the labelled
documents which words each source uses, and weighs a text's words against the source that the
document names. Rates are fitted so that the expected tokens of all sources match their
targets. Sources with more text than their target are thinned, and those with less are
repeated, so a small source reaches its weight and doesn't shrink the others. All work on
documents uses Spark's column functions; only a few numbers per source leave the cluster.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelog.plans.tables import materialize

BUCKETS = 4096  # hash values that words are counted by
TRUST = 0.95  # probability that a document names the source whose texts it is like
EVIDENCE = 8.0  # a text's words depend on each other: together they count for so many at most
ROUNDS = 25
TOLERANCE = 0.005
SEPARATORS = r"[\x20\x09-\x0D]+"


def _numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def tempered(tokens: dict[str, float], power: float = 0.5) -> dict[str, float]:
    """Weights in proportion to a power of each source's tokens; below 1 it lifts small sources."""
    total = sum(x**power for x in tokens.values()) or 1.0
    return {k: x**power / total for k, x in tokens.items()}


def token_targets(available: list[float], weights: list[float], budget: float | None) -> list[float]:
    """Tokens of each source in the mix, in proportion to its weight.

    They add up to ``budget`` times all tokens. Without a budget, the total is the largest at
    which sources with more than half of the weight reach their share without repeats.
    """
    total = (budget or 0.0) * sum(available)
    if budget is None:
        passed = 0.0
        for have, weight in sorted(zip(available, weights, strict=True), key=lambda x: x[0] / x[1]):
            passed, total = passed + weight, have / weight * sum(weights)
            if passed >= sum(weights) / 2:
                break
    return [total * w / sum(weights) for w in weights]


def word_buckets(docs: DataFrame) -> DataFrame:
    """Per document its ``source``, ``n_tokens`` and hashed lower-case words; ``row`` names it."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), SEPARATORS), lambda x: x != "")
    hashed = F.transform(words, lambda x: F.pmod(F.xxhash64(F.lower(x)), F.lit(BUCKETS)).cast("short"))
    buckets = docs.select("doc_id", "source", hashed.alias("buckets"))
    return buckets.select(F.monotonically_increasing_id().alias("row"), "*", F.size("buckets").cast("long").alias("n_tokens"))


def source_words(features: DataFrame, tokens: dict[str, float]) -> DataFrame:
    """Log-probability of each word bucket in each source of ``tokens``: at most ``BUCKETS`` rows.

    Counts cover all documents that name one of the sources, with one added to each.
    """
    words = features.where(F.col("source").isin(list(tokens))).select("source", F.explode("buckets").alias("bucket"))
    counts = words.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    chances = [
        F.log((F.sum(F.when(F.col("source") == k, F.col("n")).otherwise(0)) + 1) / (total + BUCKETS)) for k, total in tokens.items()
    ]
    return counts.groupBy("bucket").agg(F.array(*chances).alias("chances"))


def with_members(features: DataFrame, tokens: dict[str, float]) -> DataFrame:
    """Add ``members``: the probability of each source in ``tokens``, given a text's words and the source it names.

    Documents that name none of them are judged by their words and the sizes of the sources.
    """
    sources = list(tokens)
    table = materialize(features.sparkSession, source_words(features, tokens), "source-words")
    words = features.select("row", F.explode("buckets").alias("bucket")).join(F.broadcast(table), "bucket")
    evidence = F.least(F.count("*"), F.lit(EVIDENCE))
    scored = words.groupBy("row").agg(F.array(*[F.avg(F.col("chances")[k]) * evidence for k in range(len(sources))]).alias("words"))
    other = (1 - TRUST) / max(1, len(sources) - 1)
    total = sum(tokens.values())
    named = F.array(*[F.log(F.when(F.col("source") == k, TRUST).otherwise(other)) for k in sources])
    sizes = F.array(*[F.log(F.lit(tokens[k] / total)) for k in sources])
    prior = F.when(F.col("source").isin(sources), named).otherwise(sizes)
    return (
        features.drop("buckets")
        .join(scored, "row", "left")
        .withColumn("scores", F.zip_with(prior, F.coalesce("words", _numbers([0.0] * len(sources))), lambda p, w: p + w))
        .withColumn("best", F.array_max("scores"))
        .withColumn("likely", F.transform("scores", lambda x: F.exp(x - F.col("best"))))
        .withColumn("sum", F.aggregate("likely", F.lit(0.0), lambda s, x: s + x))
        .withColumn("members", F.transform("likely", lambda x: x / F.col("sum")))
    )


def mixing_rates(docs: DataFrame, weights: dict[str, float] | None = None, budget: float | None = None) -> DataFrame:
    """Fit a sampling rate for every document so that sources reach their target weights.

    ``weights`` gives each source's share of tokens; by default shares are in
    proportion to the square root of the source's tokens. Sources without a
    weight, and documents of no source, count by what their texts resemble. ``budget``
    is the size of the mix as a share of all tokens; without it see ``token_targets``. A
    warning names sources whose target no rates meet, as when their texts can't be told from
    others'. Returns ``doc_id``, ``source``, ``n_tokens``, ``rate`` (how often the document is
    expected in the mix, above 1 for scarce sources), ``kept`` (whether it is in the mix) and
    ``copies`` (how often), drawn at that rate by a hash of the doc_id. Null and empty texts have
    no tokens. If no document names a weighted source, all rates are 1. The number of sources is
    taken to be small enough for a list in every task.
    """
    spark = docs.sparkSession
    features = materialize(spark, word_buckets(docs), "features")
    named = {r["source"]: float(r["n"] or 0) for r in features.where("source is not null").groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    weights = {k: x for k, x in (weights or tempered(named)).items() if named.get(k) and x > 0}
    sources = sorted(weights)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.ceil(F.col("rate") - draw)
    columns = ("doc_id", "source", "n_tokens", "rate", (copies > 0).alias("kept"), copies.alias("copies"))
    if not sources:
        return features.withColumn("rate", F.lit(1.0)).select(*columns)
    members = with_members(features, {k: named[k] for k in sources})
    table = materialize(spark, members.select("doc_id", "source", "n_tokens", "members"), "members")

    def expected(factors: list[float]) -> list[float]:
        """Tokens of each source if documents are drawn at the factors of the sources that they belong to."""
        rated = table.select("members", (_dot(F.col("members"), _numbers(factors)) * F.col("n_tokens")).alias("tokens"))
        return list(rated.agg(*[F.sum(F.col("members")[k] * F.col("tokens")) for k in range(len(sources))]).first())

    factors = [1.0] * len(sources)
    now = expected(factors)
    targets = token_targets(now, [weights[k] for k in sources], budget)
    for _ in range(ROUNDS):
        missed = [k for k, e, t in zip(sources, now, targets, strict=True) if abs(e - t) > TOLERANCE * t]
        if not missed:
            break
        factors = [f * t / e for f, e, t in zip(factors, now, targets, strict=True)]
        now = expected(factors)
    else:
        warnings.warn(f"No rates found at which these sources meet their targets: {missed}", stacklevel=2)
    return table.withColumn("rate", _dot(F.col("members"), _numbers(factors))).select(*columns)
