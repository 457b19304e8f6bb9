"""Hashed words of whole texts, computed for many texts at once.

A word is a run of characters other than space and the controls 9 to 13, with
A-Z lower-cased and everything else left as it is. Words are named by 64-bit
hashes that are the same in every task, so no dictionary has to be shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C13)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """One random-looking number per byte; A-Z share those of a-z."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_EXACT_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""
    global _powers, _inverses
    if len(_powers) < length:
        factors = np.full(length, _BASE)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
        factors[1:] = pow(int(_BASE), -1, 1 << 64)
        _inverses = np.cumprod(factors, dtype=np.uint64)
    return _powers, _inverses


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `limit` bytes of text each; a longer text stands alone."""
    ends = np.concatenate([[0], np.cumsum(_byte_lengths(texts))])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def hashed_words(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words start.

    The second array has one entry more than there are texts. Null texts have no words.
    Without ``fold_case``, A-Z differ from a-z.
    """
    codes = _CODES if fold_case else _EXACT_CODES
    lengths = _byte_lengths(texts)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    data = np.frombuffer("".join(x or "" for x in texts.to_pylist()).encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(starts, bounds)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words, in time that does not grow with the width."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * inverses[: len(words) - width + 1])


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of `width` words.

    A text of fewer words has its whole word sequence as the only member; one
    without words has none.
    """
    words, starts = hashed_words(texts)
    weights = mixed(np.arange(1, width + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * weights[k]
    runs = mixed(runs)
    for start, stop in zip(starts[:-1], starts[1:], strict=True):
        if stop - start >= width:
            yield np.unique(runs[start : stop - width + 1])
        elif stop > start:
            short = words[start:stop] * weights[: stop - start]
            yield mixed(np.array([short.sum(dtype=np.uint64) + np.uint64(stop - start)]))
        else:
            yield np.zeros(0, np.uint64)
