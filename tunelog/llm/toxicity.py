"""Toxicity of documents: boosted trees over a few dense text features.

The lexicon holds word stems that labelled toxic texts use far more often than
others. Per document, the features measure how dense its hits are, how near they
stand to words that address the reader, and how often the text shouts, swears in
symbols or hides letters behind look-alikes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelog.llm import trees
from tunelog.llm.sampling import sampled
from tunelog.plans.tables import materialize

SAMPLE_ROWS = 12_000  # labelled documents that the model is fitted on
THRESHOLD = 0.7
STEM = 4
LEXICON = 600
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti tus usted".split()
)
#: Digits and signs commonly written for a letter.
LOOK_ALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_EDGES = ".,!?;:&%$*#|\"'()[]-…¡¿«»"
_CAPITALS, _SHOUTS, _SIGNS = re.compile(r"[A-Z]"), re.compile(r"[!?]"), re.compile(r"[#$%&*@^~|]")


def _clean(word: str) -> tuple[str, bool]:
    """The word without outer punctuation, its look-alikes read as letters, and whether it had any."""
    word = word.strip(_EDGES)
    if word.isalpha() or not any(map(str.isalpha, word)):
        return word, False
    return "".join(filter(str.isalpha, word.translate(LOOK_ALIKES))), True


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one whole text; a null text counts as empty."""
    text = text or ""
    words = text.lower().split()
    hits, hidden, disguised, near, weight = Counter(), 0, 0, 0, 0.0
    for place, raw in enumerate(words):
        word, masked = (raw, False) if raw.isalpha() else _clean(raw)
        disguised += masked
        value = lexicon.get(word[:STEM])
        if value is not None:
            hits[word[:STEM]] += 1
            weight += value
            hidden += masked
            near += any(x in SECOND_PERSON for x in words[max(0, place - 3) : place + 4])
    size, length = len(words) or 1, len(text) or 1
    count = hits.total()
    return [
        weight / size, weight, count / size, len(hits), max(hits.values(), default=0), near / size, hidden,
        disguised / size, len(_CAPITALS.findall(text)) / length, len(_SHOUTS.findall(text)) / length,
        len(_SIGNS.findall(text)) / length, math.log(size),
    ]


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            stems = Counter(_clean(x)[0][:STEM] for x in (text or "").lower().split())
            rows += [(stem, int(label), n) for stem, n in stems.items() if len(stem) == STEM]
        yield pd.DataFrame(rows, columns=["stem", "toxic", "n"])


@dataclass
class Scorer:
    """A fitted model, or a constant score where there was nothing to learn."""

    lexicon: dict[str, float]
    model: trees.BoostedTrees | None
    constant: float

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if self.model is None or not texts:
            return np.full(len(texts), self.constant)
        return self.model.probability(np.array([text_features(x, self.lexicon) for x in texts]))


def held_out() -> Column:
    """Whether a document is kept back from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Up to ``LEXICON`` stems with their log ratio of use in toxic and other texts."""
    counts = labelled.select("text", "toxic").mapInPandas(_stem_counts, "stem string, toxic int, n long")
    bad, total = F.col("toxic"), F.sum("n")
    size = counts.groupBy("toxic").agg(total.alias("words")).collect()
    words = {r["toxic"]: r["words"] for r in size}
    ratio = F.log(F.expr("(bad + 2) / (good + 2)")) + math.log((words.get(0, 0) + 1) / (words.get(1, 0) + 1))
    documents = labelled.where("toxic = 1").count()
    rows = (
        counts.groupBy("stem")
        .agg(F.sum(bad * F.col("n")).alias("bad"), F.sum((1 - bad) * F.col("n")).alias("good"), F.sum(bad).alias("texts"))
        .where(F.col("texts") >= max(3, documents // 100))
        .select("stem", ratio.alias("weight"))
        .where("weight > 1.5")
        .orderBy(F.desc("weight"), "stem")
        .limit(LEXICON)
        .collect()
    )
    return {r["stem"]: r["weight"] for r in rows}


def _features(lexicon: dict[str, float], carry: list[str]):
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[carry].assign(features=[text_features(x, lexicon) for x in batch["text"]])

    return compute


def learn(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Fit the model on labelled documents outside the held-out third.

    These are documents whose crc32 of the doc_id text leaves another remainder than
    1 modulo 3, thinned to about ``SAMPLE_ROWS`` by a hash. Without labels of both
    kinds every score is the share of toxic labels.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).where(~held_out())
    known = known.where(sampled("doc_id", known.count(), SAMPLE_ROWS))
    labelled = materialize(docs.sparkSession, docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled")
    lexicon = learn_lexicon(labelled)
    sample = labelled.mapInPandas(_features(lexicon, ["doc_id", "toxic"]), "doc_id long, toxic int, features array<double>").toPandas()
    model = None
    if sample["toxic"].nunique() == 2:
        sample = sample.sort_values("doc_id")
        model = trees.fit(np.stack(sample["features"].to_numpy()), sample["toxic"].to_numpy())
    return Scorer(lexicon, model, float(sample["toxic"].mean()) if len(sample) else 0.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for toxicity.

    Returns ``doc_id``, ``held_out`` (not learned from), ``score`` from 0 to 1 and
    ``predicted`` (1 from ``THRESHOLD`` on). Null texts count as empty. Columns other
    than doc_id and text are ignored.
    """
    scorer = learn(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scorer(batch["text"].to_pylist()))], ["doc_id", "score"])

    return (
        docs.select("doc_id", "text")
        .mapInArrow(score, "doc_id long, score double")
        .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``THRESHOLD``, with all their columns."""
    scorer = learn(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch["text"].to_pylist()) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
