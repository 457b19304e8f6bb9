"""Languages of documents as mixtures, fitted by expectation maximisation.

Every language has a distribution over letter trigrams. A document is taken as a
mixture of languages, whose shares are estimated from the likelihoods of its
trigrams; a further language is accepted only if it improves the likelihood by more
than a penalty that grows with the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAMS = 1 << 15
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_CODES = np.full(256, 0, np.uint32)  # ASCII letters in either case, then the bytes of other characters
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)


def trigrams(text: str) -> np.ndarray:
    """Hashed letter trigrams of a whole text; everything but letters separates words."""
    codes = _CODES[np.frombuffer(f" {text} ".encode(), np.uint8)]
    codes = codes[np.concatenate([[True], (codes[1:] | codes[:-1]) > 0])]
    joined = codes[:-2] * 24025 + codes[1:-1] * 155 + codes[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(17)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            totals.setdefault(lang, np.zeros(GRAMS, np.int64))
            np.add.at(totals[lang], trigrams(text), 1)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "gram": used, "n": counts[used]})


def fit_shares(likelihoods: np.ndarray, shares: np.ndarray | None = None, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Mixture shares of the columns, from equal or given ones, and the log-likelihood that they reach."""
    if shares is None:
        shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1], np.float32)
    for _ in range(rounds):
        total = likelihoods @ shares
        shares = shares * ((1 / total) @ likelihoods) / len(likelihoods)
    return shares, float(np.log(likelihoods @ shares).sum())


def text_languages(text: str | None, table: np.ndarray, penalty: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Columns and shares of the languages chosen for a text, largest share first.

    Every language is tried, however small its share, and stays if it gains more than the penalty.
    """
    if not text or not _LETTER.search(text):
        return np.zeros(0, int), np.zeros(0)
    likelihoods = table[trigrams(text)]
    shares, _ = fit_shares(likelihoods)
    order = np.argsort(-shares, kind="stable")
    chosen, kept = order[:1], np.ones(1, np.float32)
    best = float(np.log(likelihoods[:, order[0]]).sum())
    for other in order[1:]:
        tried = np.append(chosen, other)
        start = np.append(kept * np.float32(0.99), np.float32(0.01))
        fitted, reached = fit_shares(likelihoods[:, tried], start)
        if reached - best > penalty * np.log(len(likelihoods) + 1):
            chosen, best, kept = tried, reached, fitted
    rank = np.argsort(-kept, kind="stable")
    return chosen[rank], kept[rank]


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict the languages of every whole text.

    Trigram counts come from all documents with a language whose crc32 of the doc_id
    text leaves another remainder than 1 modulo 3. Returns ``doc_id``, ``held_out``
    (remainder 1), ``lang_pred`` (the language with the largest share, ``und`` for
    null texts and those without a letter, or if nothing was learned), ``score``
    (its share) and ``languages`` (all accepted ones). Other columns are ignored.
    """
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    rows = (
        docs.where(~held & F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("text", "lang")
        .mapInPandas(_counts, "lang string, gram int, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    names = sorted(rows["lang"].unique())
    table = np.full((GRAMS, max(1, len(names))), 0.5)
    table[rows["gram"], rows["lang"].map({x: i for i, x in enumerate(names)})] += rows["n"]
    table /= table.sum(axis=0)
    table = (table / table.max(axis=1, keepdims=True)).astype(np.float32)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_languages(x, table) if names else ([], []) for x in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": [names[x[0]] if len(x) else UNKNOWN for x, _ in found],
                    "score": [min(1.0, float(s[0])) if len(s) else 0.0 for _, s in found],
                    "languages": [[names[i] for i in x] for x, _ in found],
                }
            )

    return (
        docs.select("doc_id", "text")
        .mapInPandas(predict, "doc_id long, lang_pred string, score double, languages array<string>")
        .select("doc_id", held.alias("held_out"), "lang_pred", "score", "languages")
    )
