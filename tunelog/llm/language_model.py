"""Log-probabilities of whole texts under a word model learned from the corpus.

Frequent words are predicted by a log-bilinear model from the two tokens before
them. It is fitted on how often each class of words follows each other one, directly
and after one token, in all training texts. The more text there is, the more words
have a class of their own. All others share one class and are told apart by their
exact counts in the training texts. Which words are frequent, and how much each context
weighs, also follows from counts of all training texts. The counts of rare words never
pass through one place: they are packed by hash and summed by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.llm.groups import whole_groups
from tunelog.llm.words import chunks, hashed_words, mixed
from tunelog.plans.tables import materialize

FREQUENT = 1 << 16  # most frequent words, whose counts every task holds
CLASSES = 512  # at least, if there are so many words
UNITS = 24
NOISE = 64
CELLS = 1 << 16  # pairs of classes that one task sums at a time
PAIR_TOKENS = 1 << 22  # tokens that a task holds before it counts them or their pairs
CHUNK = 4 << 20
BUCKET_BYTES = 32 << 20  # text per task that sums rare words
END = np.uint64(0x454E44)  # the token after every text


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, each text closed by the end token, and the texts' starts."""
    words, starts = hashed_words(texts)
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


@dataclass
class LogBilinear:
    """Class scores that are bilinear in context and target vectors.

    The score of class w after u and v is ``near[0][u] @ near[1][w] + far[0][v] @ far[1][w] + bias[w]``;
    ``norm`` holds the logarithm of the sum over all classes for each context.
    """

    near: tuple[np.ndarray, np.ndarray]
    far: tuple[np.ndarray, np.ndarray]
    bias: np.ndarray
    norm: np.ndarray

    def log10(self, classes: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
        """Normalised log10 probability of each token."""
        last, before = _contexts(classes, starts, end)
        score = _products(self.near, last, classes) + _products(self.far, before, classes)
        return (score + self.bias[classes] - self.norm[last, before]) / np.log(10)


def _products(vectors: tuple[np.ndarray, np.ndarray], contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors[0][contexts], vectors[1][targets])


def _contexts(classes: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The two classes before each token; the end token stands before a text."""
    last = np.concatenate([[end], classes])[:-1]
    before = np.concatenate([[end], last])[:-1]
    before[starts[:-1]] = end
    return last, before


def associations(pairs: np.ndarray, noise: np.ndarray, steps: int = 150, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Context and target vectors by noise-contrastive estimation on pair counts.

    Their products tell true pairs from ones whose target is drawn by frequency. The
    expected noise is exact, so nothing is drawn. Each context counts as if it had been
    seen five more times with targets by frequency, which keeps rare ones near zero.
    """
    random = np.random.default_rng(7)
    values = [random.normal(0, 0.1, (len(noise), UNITS)).astype(np.float32) for _ in range(2)]
    first, second = ([np.zeros_like(x) for x in values] for _ in range(2))
    seen = pairs.sum(axis=1, dtype=np.float64).astype(np.float32)[:, None] + 5
    for step in range(1, steps + 1):
        slopes = [np.zeros_like(x) for x in values]
        for start in range(0, len(noise), rows):
            part = slice(start, start + rows)
            chance = 1 / (1 + NOISE * np.exp(-(values[0][part] @ values[1].T)))
            true = pairs[part] + 5 * noise
            error = (true - (true + NOISE * seen[part] * noise) * chance) / seen.sum()
            slopes[0][part] = error @ values[1]
            slopes[1] += error.T @ values[0][part]
        for value, slope, a, b in zip(values, slopes, first, second, strict=True):
            a += 0.1 * (slope - a)
            b += 0.01 * (slope**2 - b)
            value += 0.05 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-12)
    return values[0], values[1]


def context_weights(pairs: np.ndarray, scores: tuple[np.ndarray, np.ndarray], bias: np.ndarray, end: int, rows: int = 512) -> np.ndarray:
    """Weights of the two contexts' scores at which all counted texts are likeliest.

    Both contexts say partly the same, so they can't count in full. How often two classes
    stand before a token is how often they stand side by side, so Newton's method needs
    nothing but the counts of pairs.
    """
    seen = pairs[0].T.copy()
    seen[end], seen[end, end] = 0, pairs[0][:, end].sum()  # nothing else stands before a text's first token
    true = np.array([np.sum(x * y, dtype=np.float64) for x, y in zip(pairs, scores, strict=True)])
    weights = np.ones(2)
    for _ in range(10):
        slope, bend = true + 1 - weights, np.eye(2)
        far = [np.exp(np.float32(weights[1]) * scores[1])]
        far += [far[0] * scores[1], far[0] * scores[1] ** 2]
        for start in range(0, len(seen), rows):
            part = slice(start, start + rows)
            near = np.exp(np.float32(weights[0]) * scores[0][part] + bias)
            total = near @ far[0].T
            first, second = (near * scores[0][part]) @ far[0].T / total, near @ far[1].T / total
            squares = (near * scores[0][part] ** 2) @ far[0].T / total, near @ far[2].T / total
            both = (near * scores[0][part]) @ far[1].T / total
            moments = first, second, squares[0] - first**2, both - first * second, squares[1] - second**2
            a, b, aa, ab, bb = (np.sum(seen[part] * x, dtype=np.float64) for x in moments)
            slope = slope - [a, b]
            bend = bend + [[aa, ab], [ab, bb]]
        step = np.linalg.solve(bend, slope)
        weights += step
        if abs(step).max() < 1e-4:
            break
    return weights


def fit(pairs: np.ndarray, end: int) -> LogBilinear:
    """Fit the model on counts of adjacent pairs and of pairs with one token between."""
    noise = pairs[0].sum(axis=0, dtype=np.float64) + 0.5
    noise = (noise / noise.sum()).astype(np.float32)
    near, far = (associations(x, noise) for x in pairs)
    bias = np.log(noise)
    weights = context_weights(pairs, (near[0] @ near[1].T, far[0] @ far[1].T), bias, end)
    near, far = ((x[0] * np.float32(k), x[1]) for x, k in zip((near, far), weights, strict=True))
    norm = np.log(np.exp(near[0] @ near[1].T + bias) @ np.exp(far[0] @ far[1].T).T)
    return LogBilinear(near, far, bias, norm)


def _pack_pairs(known: np.ndarray, classes: np.ndarray, end: int, size: int):
    """Counts of class pairs at distance one and two, packed by ranges of pairs."""

    def packed(held: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
        codes, counts = np.unique(np.concatenate(held), return_counts=True)
        block = codes // CELLS
        cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(block[a]), (codes[a:b] % CELLS).astype(np.uint16).tobytes(), counts[a:b].astype(np.int32).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for start, stop in chunks(batch["text"]):
                words, starts = tokens(batch["text"][start:stop])
                places = _places(words, known)
                own = np.where(places < 0, 0, classes[places])
                last, before = _contexts(own, starts, end)
                held += [last * size + own, (size + before) * size + own]
                if sum(map(len, held)) > 2 * PAIR_TOKENS:
                    yield _pair_rows(packed(held))
                    held = []
        if held:
            yield _pair_rows(packed(held))

    return pack


def _pair_rows(rows: Iterator[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    block, cells, counts = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(cells, pa.binary()), pa.array(counts, pa.binary())], ["block", "cells", "counts"])


def _sum_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of summed counts per range of pairs, from rows sorted by range."""
    now, total = None, np.zeros(CELLS)
    for batch in batches:
        for block, cells, counts in zip(batch["block"], batch["cells"], batch["counts"], strict=True):
            if now is not None and block != now:
                yield pd.DataFrame({"block": [now], "counts": [total.astype(np.float32).tobytes()]})
                total[:] = 0
            now = block
            total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.int32)
    if now is not None:
        yield pd.DataFrame({"block": [now], "counts": [total.astype(np.float32).tobytes()]})


def class_pairs(texts: DataFrame, known: np.ndarray, classes: np.ndarray, end: int, size: int) -> np.ndarray:
    """How often each class follows each other one in all texts: directly, and after one token."""
    blocks = -(-2 * size * size // CELLS)
    rows = (
        texts.select("text")
        .mapInArrow(_pack_pairs(known, classes, end, size), "block int, cells binary, counts binary")
        .repartition(min(blocks, 200), "block")
        .sortWithinPartitions("block")
        .mapInPandas(_sum_pairs, "block int, counts binary")
    )
    total = np.zeros((blocks, CELLS), np.float32)
    for row in rows.toLocalIterator():
        total[row["block"]] = np.frombuffer(row["counts"], np.float32)
    return total.reshape(-1)[: 2 * size * size].reshape(2, size, size)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and their counts, for some millions of tokens at a time."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    held: list[np.ndarray] = []
    for batch in batches:
        for start, stop in chunks(batch["text"]):
            held.append(tokens(batch["text"][start:stop])[0])
            if sum(map(len, held)) > PAIR_TOKENS:
                yield counted(held)
                held = []
    if held:
        yield counted(held)


def _places(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted known words, or -1."""
    places = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[places] == words, places, -1)


def _pack_rare(known: np.ndarray, buckets: int):
    """All words but the known ones, packed by hash with their documents and whether these are learned from."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = pa.array(batch["text"], pa.string())
            for start, stop in chunks(texts, CHUNK):
                words, starts = tokens(texts[start:stop])
                rows = np.repeat(np.arange(start, stop), np.diff(starts))
                rare = _places(words, known) < 0
                words, rows = words[rare], rows[rare]
                docs, learned = batch["doc_id"].to_numpy()[rows], ~batch["held_out"].to_numpy()[rows]
                bucket = (words >> np.uint64(32)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                made = [
                    (b, words[o].tobytes(), docs[o].tobytes(), learned[o].tobytes())
                    for b in range(buckets)
                    if len(o := order[cuts[b] : cuts[b + 1]])
                ]
                yield pd.DataFrame(made, columns=["bucket", "words", "docs", "learned"])

    return pack


def _sum_rare(slots: int):
    """Count the words of each bucket; pack what they add to documents by a hash of the document."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "bucket"):
            words, docs, learned = (np.frombuffer(b"".join(group[c]), t) for c, t in (("words", np.uint64), ("docs", np.int64), ("learned", bool)))
            values, places = np.unique(words, return_inverse=True)
            counts = np.bincount(places[learned], minlength=len(values))
            ids, rows = np.unique(docs, return_inverse=True)
            logs = np.bincount(rows, np.log10(counts[places] + 1.0))
            known = np.bincount(rows, counts[places] > 0).astype(np.int64)
            slot = (mixed(ids.view(np.uint64)) % np.uint64(slots)).astype(np.int64)
            made = [(int(k), *(x[slot == k].tobytes() for x in (ids, logs, known))) for k in np.unique(slot)]
            yield pd.DataFrame(made, columns=["slot", "docs", "logs", "known"])

    return count


def _merge_rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document from the packed sums of all buckets."""
    for group in whole_groups(batches, "slot"):
        docs, logs, known = (np.frombuffer(b"".join(group[c]), t) for c, t in (("docs", np.int64), ("logs", float), ("known", np.int64)))
        ids, rows = np.unique(docs, return_inverse=True)
        yield pd.DataFrame({"doc_id": ids, "logs": np.bincount(rows, logs), "known": np.bincount(rows, known).astype(np.int64)})


def _classes(known: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """A class for each of the most frequent words and the end token; class 0 is shared by all others."""
    order = np.argsort(np.where(known == END, -np.inf, -counts), kind="stable")
    top = order[: most - 1]
    top = top[(counts[top] > 2) | (known[top] == END)]
    classes = np.zeros(len(known), np.int64)
    classes[top] = np.arange(1, len(top) + 1)
    return classes


def text_scores(docs: DataFrame) -> DataFrame:
    """Score every whole text by a unigram base and by the log-bilinear model.

    The models learn from all documents whose crc32 of the doc_id text leaves another
    remainder than 2 modulo 7. The number of words with a class of their own grows with
    the cube root of the training tokens, as a table of all pairs of classes has to fit
    in memory. Tokens are words with A-Z lower-cased, then one end token. Returns ``doc_id``, ``held_out`` (remainder 2), ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 of add-one
    unigram probabilities) and ``score`` (log10 probability by the model). Null texts
    count as empty and consist of the end token. Other columns are ignored.
    """
    spark = docs.sparkSession
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    texts = docs.select("doc_id", "text", held.alias("held_out"))
    vocabulary = materialize(
        spark,
        texts.where("not held_out").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "vocabulary",
    )
    total = vocabulary.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    train_tokens, train_words = int(total["tokens"]), int(total["words"])
    most = max(CLASSES, int(2 * np.cbrt(train_tokens)))
    others = F.col("word") != int(END)
    top = vocabulary.orderBy(others, F.desc("n"), "word").limit(max(most, FREQUENT)).collect() or [(int(END), 0)]
    known, counts = np.array([r[0] for r in top], np.int64).view(np.uint64), np.array([r[1] for r in top])
    order = np.argsort(known)
    known, counts = known[order], counts[order]

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4, int(size) // BUCKET_BYTES)
    packed = (
        texts.mapInPandas(_pack_rare(known, buckets), "bucket int, words binary, docs binary, learned binary")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInPandas(_sum_rare(buckets), "slot int, docs binary, logs binary, known binary")
    )
    rare = (
        materialize(spark, packed, "rare")
        .repartition(buckets, "slot")
        .sortWithinPartitions("slot")
        .mapInPandas(_merge_rare, "doc_id long, logs double, known long")
    )

    classes = _classes(known, counts, most)
    end, count = int(classes[np.searchsorted(known, END)]), int(classes.max()) + 1
    model = fit(class_pairs(texts.where("not held_out"), known, classes, end, count), end)
    own_class = classes > 0
    pool = np.log10(train_tokens - int(counts[own_class].sum()) + train_words - int((counts[own_class] > 0).sum()) + 1)
    base_logs = np.log10(counts + 1.0)
    chance_logs = np.where(own_class, 0, base_logs - pool)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch["text"]):
                words, starts = tokens(batch["text"][start:stop])
                places = _places(words, known)
                own = np.where(places < 0, 0, classes[places])
                value = np.where(places < 0, 0, base_logs[places])
                chance = model.log10(own, starts, end).astype(np.float64) + np.where(places < 0, -pool, chance_logs[places])
                parts = [np.diff(starts), *(np.add.reduceat(x, starts[:-1]) for x in ((places >= 0) & (counts[places] > 0), value, chance))]
                parts[1] = parts[1].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:stop], *map(pa.array, parts)], ["doc_id", "n_tokens", "frequent", "base", "chance"]
                )

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, frequent long, base double, chance double")
    zero = F.lit(0)
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        held.alias("held_out"),
        "n_tokens",
        (F.col("frequent") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", zero) - F.col("n_tokens") * float(np.log10(train_tokens + train_words + 1))).alias("base_score"),
        (F.col("chance") + F.coalesce("logs", zero)).alias("score"),
    )
