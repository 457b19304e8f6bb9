"""Main text of web pages, chosen block by block by a recurrent labeller.

A page is a sequence of leaf blocks. A bidirectional LSTM reads hashed vectors of
each block's tag path and words in page order, so a block is judged in the context
of the whole page. The labeller learns from pages that mark their parts with
telling elements (article, nav, footer and so on); each is also shown with these
elements replaced by plain ones that carry common class names, and with further
clutter around the article, so that it does not depend on one template.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tunelog.llm.page_blocks import Block, blocks
from tunelog.llm.sampling import check_sample, sampled

SAMPLE_PAGES = 300
PATH, WORDS, UNITS = 64, 16, 16
INPUTS = PATH + WORDS + 4
PADDED_BLOCKS = 16_384  # blocks, padding included, that are labelled at once
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that hold the article, and those that never belong to it.
MAIN = frozenset(("article", "main"))
CLUTTER = frozenset("nav header footer aside form menu dialog button ad ads advert comments sidebar cookie notice".split())
#: Paths by which pages without telling elements mark the article and what surrounds it.
MAIN_PATHS = (
    ("div", "content"), ("div", "post", "body"), ("div", "entry", "content"), ("div", "article", "text"),
    ("section", "story"), ("div", "main"), ("main",), ("article",), ("td", "article"), ("div", "page", "text"),
)
CLUTTER_PATHS = (
    ("nav",), ("div", "menu"), ("div", "nav", "bar"), ("header",), ("div", "header"), ("footer",), ("div", "footer"), ("aside",),
    ("div", "sidebar"), ("div", "cookie", "notice"), ("div", "consent", "banner"), ("div", "ad"), ("div", "ads"), ("div", "advert"),
    ("div", "sponsored"), ("div", "promo"), ("form",), ("div", "newsletter", "form"), ("section", "comments"), ("div", "comments"),
    ("div", "comment", "list"), ("ol", "comments"), ("div", "related", "posts"), ("div", "share", "social"), ("div", "breadcrumb"),
)


def _slot(text: str, size: int) -> int:
    return zlib.crc32(text.encode()) % size


def page_vectors(page: list[Block]) -> np.ndarray:
    """One row per block: hashed path names, hashed words, length, links and place in the page."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    for i, block in enumerate(page):
        for name in set(block.path) - {"html", "body"}:
            rows[i, _slot("heading" if name in HEADINGS else name, PATH)] = 1
        words = block.text.lower().split()
        for word in words:
            rows[i, PATH + _slot(word, WORDS)] += 1 / len(words)
        rows[i, -4:] = np.log1p(len(block.text)) / 8, block.linked, i / len(page), 1
    return rows


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        shape = (INPUTS + UNITS, 4 * UNITS)
        self.weights = [
            random.normal(0, 0.15, shape).astype(np.float32), random.normal(0, 0.15, shape).astype(np.float32),
            random.normal(0, 0.15, 2 * UNITS + 1).astype(np.float32),
        ]

    @staticmethod
    def _run(x: np.ndarray, mask: np.ndarray, w: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        pages, steps, _ = x.shape
        h = c = np.zeros((pages, UNITS), np.float32)
        out, kept = np.zeros((pages, steps, UNITS), np.float32), []
        for t in range(steps):
            joined = np.concatenate([x[:, t], h], axis=1)
            z = joined @ w
            gates = 1 / (1 + np.exp(-z[:, : 3 * UNITS]))
            i, f, o = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
            g, m = np.tanh(z[:, 3 * UNITS :]), mask[:, t, None]
            if learning:
                kept.append((joined, i, f, o, g, c, m))
            c = m * (f * c + i * g) + (1 - m) * c
            h = m * (o * np.tanh(c)) + (1 - m) * h
            out[:, t] = h
        return out, kept

    @staticmethod
    def _back(slopes: np.ndarray, kept: list, w: np.ndarray) -> np.ndarray:
        total = np.zeros_like(w)
        dh = dc = np.zeros((len(slopes), UNITS), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            joined, i, f, o, g, before, m = kept[t]
            c = m * (f * before + i * g) + (1 - m) * before
            dh = dh + slopes[:, t]
            tanh = np.tanh(c)
            own, cell = dh * m, dc + dh * m * o * (1 - tanh**2)
            inner = cell * m
            dz = np.concatenate(
                [inner * g * i * (1 - i), inner * before * f * (1 - f), own * tanh * o * (1 - o), inner * i * (1 - g**2)], axis=1
            )
            total += joined.T @ dz
            dh = (dz @ w.T)[:, INPUTS:] + dh * (1 - m)
            dc = inner * f + dc * (1 - m)
        return total

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages))
        x, mask = np.zeros((len(pages), steps, INPUTS), np.float32), np.zeros((len(pages), steps), np.float32)
        for i, page in enumerate(pages):
            x[i, : len(page)], mask[i, : len(page)] = page, 1
        return x, mask

    def _outputs(self, x: np.ndarray, mask: np.ndarray, learning: bool = False):
        ahead, kept = self._run(x, mask, self.weights[0], learning)
        behind, kept_behind = self._run(x[:, ::-1], mask[:, ::-1], self.weights[1], learning)
        both = np.concatenate([ahead, behind[:, ::-1], np.ones((*mask.shape, 1), np.float32)], axis=2)
        return 1 / (1 + np.exp(-(both @ self.weights[2]))), both, kept, kept_behind

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, size: int = 32, rate: float = 0.01) -> None:
        """Minimise the log loss of the block labels with Adam."""
        random = np.random.default_rng(3)
        first = [np.zeros_like(w) for w in self.weights]
        second, step = [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = random.permutation(len(pages))
            for start in range(0, len(order), size):
                part = order[start : start + size]
                x, mask = self._padded([pages[i] for i in part])
                y = np.zeros_like(mask)
                for row, i in enumerate(part):
                    y[row, : len(labels[i])] = labels[i]
                p, both, kept, kept_behind = self._outputs(x, mask, learning=True)
                error = (p - y) * mask / mask.sum()
                inner = error[:, :, None] * self.weights[2][:-1]
                slopes = [
                    self._back(inner[:, :, :UNITS], kept, self.weights[0]),
                    self._back(inner[:, ::-1, UNITS:], kept_behind, self.weights[1]),
                    np.einsum("ps,psu->u", error, both),
                ]
                step += 1
                for w, d, a, b in zip(self.weights, slopes, first, second, strict=True):
                    a += 0.1 * (d - a)
                    b += 0.01 * (d**2 - b)
                    w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)

    def main_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Per page, whether each block belongs to the main text. Pages of similar length run together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: -len(pages[i]))
        while order:
            # Pages are padded to the longest, which comes first.
            size = max(1, PADDED_BLOCKS // len(pages[order[0]]))
            part, order = order[:size], order[size:]
            p = self._outputs(*self._padded([pages[i] for i in part]))[0]
            for row, i in enumerate(part):
                found[i] = p[row, : len(pages[i])] >= 0.5
        return found


def _clutter(most: int, source: list[Block], around: tuple[str, ...], random: np.random.Generator) -> list[Block]:
    """Blocks of up to ``most`` unwanted page parts, with the words of given blocks."""
    made = []
    for k in random.permutation(len(CLUTTER_PATHS))[: random.integers(0, most + 1)]:
        for _ in range(random.integers(1, 5)):
            inner = (("p",), ("li",), ("ul", "li"), (), ("div",))[random.integers(5)]
            text = source[random.integers(len(source))].text
            made.append(Block((*around, *CLUTTER_PATHS[k], *inner), text, float(random.random() < 0.4)))
    return made


def _variants(page: list[Block], random: np.random.Generator) -> Iterator[tuple[list[Block], np.ndarray]]:
    """The page as it is, and twice with other templates around its parts."""
    inside = [bool(MAIN & set(b.path)) and not CLUTTER & set(b.path) for b in page]
    yield page, np.array(inside)
    main = [b for b, x in zip(page, inside, strict=True) if x]
    for _ in range(2):
        frame = MAIN_PATHS[random.integers(len(MAIN_PATHS))]
        story = [Block((*frame, b.path[-1]), b.text, b.linked) for b in main]
        cut = random.integers(0, len(story) + 1)
        parts = [
            (_clutter(6, page, (), random), False), (story[:cut], True), (_clutter(1, page, frame, random), False),
            (story[cut:], True), (_clutter(6, page, (), random), False),
        ]
        yield [b for part, _ in parts for b in part], np.array([label for part, label in parts for _ in part], bool)


def train(pages: list[str]) -> Labeller:
    """Fit a labeller on pages that have an article or main element."""
    random = np.random.default_rng(17)
    parsed = [p for p in map(blocks, pages) if any(MAIN & set(b.path) for b in p)]
    examples = [(page_vectors(p), y) for page in parsed for p, y in _variants(page, random) if len(p)]
    model = Labeller()
    if examples:
        model.fit([x for x, _ in examples], [y for _, y in examples])
    return model


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page from its whole html.

    Returns ``page_id``, ``url``, ``text`` (blocks of the article joined by one
    space; empty if there is none) and ``n_chars``. Null pages count as empty. The
    labeller is fitted on about ``SAMPLE_PAGES`` pages chosen by a hash of their id.
    Other columns are ignored.
    """
    marked = pages.where("html is not null").select("page_id", "html")
    rows = marked.count()
    sample = marked.where(sampled("page_id", rows, SAMPLE_PAGES)).toPandas().sort_values("page_id")
    check_sample(len(sample), rows, SAMPLE_PAGES)
    model = train(sample["html"].tolist())

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                parsed = [blocks(x) for x in rows["html"]]
                chosen = model.main_blocks([page_vectors(p) for p in parsed])
                texts = [" ".join(b.text for b, x in zip(p, c, strict=True) if x) for p, c in zip(parsed, chosen, strict=True)]
                yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(x) for x in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
