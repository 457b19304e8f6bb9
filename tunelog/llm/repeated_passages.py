"""Removal of passages that occur more than once in a corpus.

A passage of ``width`` words can only repeat if the shorter windows inside it
do. So windows of a short length are compared first; only where one repeats are
windows of twice that length compared, and so on up to ``width``.

Of the windows of one length, those with the least hash in each passage are
enough: equal passages have equal ones. At half the width that is about one
window in ten words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tunelog.llm.words import chunks, hashed_words, mixed, run_hashes
from tunelog.plans.tables import materialize
from tunelog.session import ship_with_tasks

ship_with_tasks(__name__)

WIDTH = 35
SHORTEST = 16

WINDOWS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int32()), ("repeated", pa.bool_())])


def lengths(width: int = WIDTH, shortest: int = SHORTEST) -> list[int]:
    """Window lengths up to ``width``, each at most twice the one before."""
    out = [width]
    while (out[0] + 1) // 2 >= shortest:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """Least or greatest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _covered(places: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of a text's words lie in its windows of ``width`` words that start at ``places``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.minimum(places, size), 1)
    np.add.at(edges, np.minimum(places + width, size), -1)
    return np.cumsum(edges)[:size] > 0


def _word_numbers(places: pa.Array, starts: np.ndarray) -> np.ndarray:
    """Places in single texts as places in all texts taken together."""
    owners = np.repeat(starts[:-1], np.diff(places.offsets.to_numpy()))
    return np.minimum(owners + places.flatten().to_numpy(), starts[-1])


def _candidates(texts: pa.Array, places: pa.Array | None, length: int, shorter: int, width: int):
    """Text number, word number and hash of the windows to compare at one length.

    ``places`` holds where windows of the length before repeat. Passages without one are left out.
    """
    words, starts = hashed_words(texts, fold_case=False)
    if len(words) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ends = np.repeat(starts[1:], np.diff(starts))
    passages = np.arange(len(words) - width + 1)
    live = passages + width <= ends[: len(passages)]
    if places is not None:
        # A passage holds a window if the window starts in its first words.
        found = np.zeros(len(words) + 2, np.int64)
        np.add.at(found, _word_numbers(places, starts) + 1, 1)
        found = np.cumsum(found)
        live &= found[passages + width - shorter + 1] > found[passages]
    hashes, span = run_hashes(words, length), width - length + 1
    least = np.zeros(len(hashes) + span - 1, np.uint64)
    least[span - 1 : span - 1 + len(passages)] = np.where(live, _sliding(hashes, span, np.minimum), np.uint64(0))
    chosen = np.flatnonzero(_sliding(least, span, np.maximum) == hashes)
    owner = np.searchsorted(starts, chosen, "right") - 1
    return owner, chosen - starts[owner], hashes[chosen]


def _ask(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Windows as rows that tell by their key which ones to compare.

    A hash that occurs more than once here is settled. One row still carries it to the
    rows of other tasks; the others get keys of their own, so that no key becomes hot.
    """
    order = np.argsort(hashes, kind="stable")
    ids, places, hashes = ids[order], places[order], hashes[order]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    repeated = again.copy()
    repeated[:-1] |= again[1:]
    own = mixed(mixed(ids.astype(np.uint64)) + places.astype(np.uint64))
    key = np.where(again, own, hashes).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(ids), pa.array(places.astype(np.int32)), pa.array(repeated)], schema=WINDOWS
    )


def _windows(length: int, shorter: int, width: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            parts = []
            for start, stop in chunks(batch["text"]):
                places = batch["places"][start:stop] if shorter else None
                owner, place, hashes = _candidates(batch["text"][start:stop], places, length, shorter, width)
                parts.append((ids[start + owner], place, hashes))
            if parts:
                yield _ask(*(np.concatenate(column) for column in zip(*parts, strict=True)))

    return windows


def _kept(width: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if places.is_valid:
                    covered = _covered(places.values.to_numpy(), width, len(words))
                    words = [words[i] for i in np.flatnonzero(~covered)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return kept


def repeated_windows(texts: DataFrame, width: int = WIDTH, shortest: int = SHORTEST) -> DataFrame:
    """Where the windows of ``width`` words start that occur more than once: ``doc_id`` and ``places``."""
    places, shorter = None, 0
    for length in lengths(width, shortest):
        known = texts
        if shorter:
            known = texts.join(materialize(texts.sparkSession, places, "windows"), "doc_id")
        windows = known.mapInArrow(_windows(length, shorter, width), "key long, doc_id long, place int, repeated boolean")
        again = F.col("repeated") | (F.count("*").over(W.partitionBy("key")) > 1)
        found = windows.withColumn("repeated", again).where("repeated")
        places, shorter = found.groupBy("doc_id").agg(F.collect_list("place").alias("places")), length
    return places


def without_repeated_passages(docs: DataFrame, width: int = WIDTH, shortest: int = SHORTEST) -> DataFrame:
    """Every text without the words of passages that occur more than once, in any document.

    A passage is ``width`` words in a row, compared as they are written; words end at a
    space or one of the controls 9 to 13. Every occurrence goes, the first one too.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one
    space. Null texts have no words, and texts of fewer than ``width`` words stay whole. A
    ``doc_id`` stands for one text; rows without one keep all their words. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    # The last windows and this join use the same texts dealt by doc_id, so Spark shuffles them once.
    named = texts.where("doc_id is not null")
    found = named.join(repeated_windows(named, width, shortest), "doc_id", "left")
    others = texts.where("doc_id is null").withColumn("places", F.lit(None).cast("array<int>"))
    return found.union(others).mapInArrow(_kept(width), "doc_id long, n_words long, n_removed long, text string")
