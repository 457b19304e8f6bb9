"""Texts as ids of a public SentencePiece vocabulary, and back.

A text is split at spaces, and every word starts with the mark that stands for the
space before it. Each distinct word is cut into the pieces of the highest total
score. Words are sorted, so those with a common beginning lie side by side like
branches of a prefix tree, and scores up to the end of a common beginning are
computed once. The tree is walked one character deeper at a time for all words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunelog.llm.words import chunks, mixed

MARK = "▁"
LITERAL_MARK = 0x110000  # a mark that is part of the text; no piece has it
SHORT = 48  # longer words share too little to be walked together
WALKED = 1 << 12  # words that are walked together
CHUNK = 2 << 20  # bytes of text that are encoded together
BYTE_COST = 14.0  # cost of a character without a piece, per byte
FILTER_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Vocabulary with lookup of many substrings at once.

    The file ranks its pieces by usefulness and has no probabilities; a piece of
    rank r gets the log-probability that Zipf's law gives to it. Pieces of several
    marks are not used, as every mark starts a word.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        usable = [
            i for i, x in enumerate(self.names)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and MARK not in x[1:]
        ]
        keys = np.array([self._key(self.names[i]) for i in usable], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable)[order]
        ranks = np.array([max(0.0, -model.get_score(int(i))) for i in self.ids])
        self.scores = -np.log(np.minimum(ranks, len(self.names)) + 10.0)
        self.longest = max(len(self.names[i]) for i in usable)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.texts = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.encode() for i, x in enumerate(self.names)]
        mark = MARK.encode()
        self.texts = [x.replace(mark, b" ") if not model.is_byte(i) else x for i, x in enumerate(self.texts)]

    @staticmethod
    def _key(piece: str) -> int:
        total = sum(int(c) * pow(int(_BASE), i, 1 << 64) for i, c in enumerate(mixed(np.array([ord(x) + 1 for x in piece], np.uint64))))
        return int(mixed(np.array([total & (2**64 - 1)], np.uint64))[0])

    def find(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which substring hashes are pieces, and their places in the sorted vocabulary."""
        keys = mixed(sums)
        hopeful = np.flatnonzero(self.filter[keys >> np.uint64(64 - FILTER_BITS)])
        places = np.minimum(np.searchsorted(self.keys, keys[hopeful]), len(self.keys) - 1)
        right = self.keys[places] == keys[hopeful]
        return hopeful[right], places[right]


def best_cuts(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words, one after the other, and the number of ids of each word.

    The words come sorted and distinct and without their mark.
    """
    lengths = np.array([len(x) for x in words]) + 1
    width = int(lengths.max())
    codes = np.zeros((len(words), width), np.uint32)
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    codes[:, 0] = ord(MARK)
    codes[:, 1:][np.arange(1, width) < lengths[:, None]] = np.where(flat == ord(MARK), LITERAL_MARK, flat)
    differ = np.ones((len(words), width), bool)
    differ[1:] = codes[1:] != codes[:-1]
    branch = np.where(differ.any(axis=1), differ.argmax(axis=1), width)  # depth at which a word leaves its predecessor
    branch[0] = 0
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(width, _BASE)]), dtype=np.uint64)
    inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(width, _INVERSE)]), dtype=np.uint64)
    sums = np.zeros((len(words), width + 1), np.uint64)
    np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * powers[:width], axis=1, out=sums[:, 1:])
    score = np.zeros((len(words), width + 1), np.float32)
    back = np.zeros((len(words), width + 1), np.int16)
    chosen = np.full((len(words), width + 1), -1, np.int32)
    for depth in range(1, width + 1):
        alive = np.flatnonzero(lengths >= depth)
        is_new = branch[alive] < depth
        new = alive[is_new]
        size = np.array([1, 2, 3, 4])[np.searchsorted([0x80, 0x800, 0x10000], codes[new, depth - 1], "right")]
        best = score[new, depth - 1] - BYTE_COST * size
        steps, found = np.ones(len(new), np.int16), np.full(len(new), -1, np.int32)
        for step in range(1, min(depth, pieces.longest) + 1):
            hit, place = pieces.find((sums[new, depth] - sums[new, depth - step]) * inverses[depth - step])
            value = score[new[hit], depth - step] + pieces.scores[place]
            better = value > best[hit]
            hit, place = hit[better], place[better]
            best[hit], steps[hit], found[hit] = value[better], step, pieces.ids[place]
        source = np.cumsum(is_new) - 1  # others take over the state of the word before
        score[alive, depth], back[alive, depth], chosen[alive, depth] = best[source], steps[source], found[source]
    return _traced(words, lengths, back, chosen, pieces)


def _traced(words: list[str], at: np.ndarray, back: np.ndarray, chosen: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Follow the best steps from the ends of all words to their starts."""
    rows, owners, found = np.arange(len(words)), [], []
    while len(rows):
        ids = chosen[rows, at]
        spelled = np.flatnonzero(ids < 0)
        owners.append(rows)
        found.append(ids)
        for i in spelled.tolist():  # a character without a piece is written as bytes, last byte first
            place = int(at[i])
            spelling = pieces.bytes[list((MARK if place == 1 else words[rows[i]][place - 2]).encode())][::-1]
            ids[i] = spelling[0]
            if len(spelling) > 1:
                owners.append(np.full(len(spelling) - 1, rows[i]))
                found.append(spelling[1:])
        at = at - back[rows, at]
        rows, at = rows[at > 0], at[at > 0]
    owners, found = np.concatenate(owners)[::-1], np.concatenate(found)[::-1]
    order = np.argsort(owners, kind="stable")
    return found[order].astype(np.int32), np.bincount(owners, minlength=len(words))


def long_cuts(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`best_cuts` for long words, such as texts without spaces.

    The words are laid end to end, and the pieces that occur anywhere in them are
    found for all places at once. One pass then keeps the best way to each place. As no
    piece reaches from one word into the next, every word is cut as if it stood alone.
    """
    lengths = np.array([len(x) for x in words]) + 1
    firsts = np.cumsum(lengths) - lengths
    text = "".join(MARK + x for x in words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    codes[codes == ord(MARK)] = LITERAL_MARK
    codes[firsts] = ord(MARK)
    size = len(codes)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BASE)]), dtype=np.uint64)
    inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _INVERSE)]), dtype=np.uint64)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mixed(codes.astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
    steps, starts, places = [], [], []
    for step in range(1, min(pieces.longest, size) + 1):
        hit, place = pieces.find((sums[step:] - sums[:-step]) * inverses[: size - step + 1])
        steps.append(np.full(len(hit), step))
        starts.append(hit)
        places.append(place)
    steps, starts, places = (np.concatenate(x) for x in (steps, starts, places))
    order = np.lexsort((steps, starts + steps))
    ends = np.searchsorted((starts + steps)[order], np.arange(1, size + 2)).tolist()
    steps, places = steps[order].tolist(), places[order]
    values, ids = pieces.scores[places].tolist(), pieces.ids[places].tolist()
    spelling = (BYTE_COST * np.array([1, 2, 3, 4])[np.searchsorted([0x80, 0x800, 0x10000], codes, "right")]).tolist()
    score, back, chosen = [0.0] * (size + 1), [1] * (size + 1), [-1] * (size + 1)
    for end in range(1, size + 1):
        best = score[end - 1] - spelling[end - 1]
        for k in range(ends[end - 1], ends[end]):
            value = score[end - steps[k]] + values[k]
            if value > best:
                best, back[end], chosen[end] = value, steps[k], ids[k]
        score[end] = best
    found, owners, at = [], [], size
    while at:
        cut = [chosen[at]] if chosen[at] >= 0 else pieces.bytes[list(text[at - 1].encode())][::-1].tolist()
        found += cut
        owners += [at - 1] * len(cut)
        at -= back[at]
    owner = np.searchsorted(firsts, np.array(owners), "right") - 1
    return np.array(found[::-1], np.int32), np.bincount(owner, minlength=len(words))


def encode(texts: list[str | None], pieces: Pieces) -> list[np.ndarray | None]:
    """Piece ids of whole texts. A null text has none, and an empty one an empty list."""
    split = [x.split(" ") if x else [] for x in texts]
    words = sorted({w for x in split for w in x})
    long = [w for w in words if len(w) > SHORT]
    words = [w for w in words if len(w) <= SHORT]
    parts = [words[i : i + WALKED] for i in range(0, len(words), WALKED)]
    cuts = [best_cuts(part, pieces) for part in parts]
    if long:
        parts.append(long)
        cuts.append(long_cuts(long, pieces))
    if not parts:
        return [None if x is None else np.zeros(0, np.int32) for x in texts]
    ids, sizes = np.concatenate([x for x, _ in cuts]), np.concatenate([x for _, x in cuts])
    number = {w: i for i, w in enumerate(w for part in parts for w in part)}
    used = np.array([number[w] for x in split for w in x])
    ends = np.cumsum(sizes[used])
    places = np.repeat((np.cumsum(sizes) - sizes)[used] - (ends - sizes[used]), sizes[used]) + np.arange(ends[-1])
    bounds = np.concatenate([[0], ends])[np.cumsum([len(x) for x in split])]
    return [None if t is None else x for t, x in zip(texts, np.split(ids[places], bounds[:-1]), strict=True)]


def decode(ids: np.ndarray | None, pieces: Pieces) -> str | None:
    """The text of piece ids, without the space that the first mark stands for."""
    if ids is None:
        return None
    return b"".join([pieces.texts[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text and read it back.

    Returns ``doc_id``, ``pieces`` (ids in the vocabulary file ``model``),
    ``n_pieces`` and ``decoded``, which equals the text. Null texts give nulls and
    empty texts an empty list. Other columns are ignored. The file is read by the
    tasks, so it must lie at that path on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for start, stop in chunks(batch["text"], CHUNK):
                ids = encode(batch["text"][start:stop].to_pylist(), pieces)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][start:stop],
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array([None if x is None else len(x) for x in ids], pa.int64()),
                        pa.array([decode(x, pieces) for x in ids], pa.string()),
                    ],
                    ["doc_id", "pieces", "n_pieces", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, pieces array<int>, n_pieces long, decoded string")
