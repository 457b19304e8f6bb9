"""Secrets in whole texts: known patterns, and strings too random to be words.

Known forms are found by pattern. Other long strings are candidates if the Shannon
entropy of some window of their characters exceeds what their character class
(hexadecimal, letters and digits, or base64) has in ordinary identifiers. All of it
is built from Spark's own column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the value, and the value's least length.
KNOWN = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character class of a candidate and the window entropy in bits from which it counts as random.
#: Long words of one case come close to random letters, so these need more.
CLASSES = ((r"^[0-9A-Fa-f]+$", 2.9), (r"^([A-Z]?[a-z]+|[A-Z]+)$", 3.65), (r"^[A-Za-z0-9]+$", 3.5), (r"^[A-Za-z0-9+/_=-]+$", 3.6))
#: Harmless strings: joined words, UUIDs, placeholders, runs of the alphabet or of digits, paths made of words, and dates.
ALLOWED = (
    r"^(?!.*[A-Z](?![a-z]{2}))(?=.+[A-Z+/_=-])[^0-9]+$|^[A-Z]+[+/_=-][A-Z+/_=-]*$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|placeholder|changeme|dummy|redacted|x{6}",
    r"(?i)^[a-z]*abcdefgh[a-z]*[0-9+/=_-]*$",
    r"^(?=.*/)(?!.*([A-Z](?![a-z]{2})|[0-9]{5}|[0-9][A-Za-z]))[A-Za-z0-9/_-]+$|^[0-9_+=/-]+$",
    r"^([A-Za-z]?[a-z]*+[_/=+-])*+\d{4}-\d{2}-\d{2}([_/=+-]([A-Za-z]?[a-z]*+|[0-9]*+))*+$",
)


def _found(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches, in code points.

    The pieces between matches and the matches themselves have lengths that add up
    to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(matches)).alias("gap"),
        matches.alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["match"].alias("value"))
        spans = F.when(F.char_length(part["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(none)


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` successive characters.

    The sum of n*log2(n) over character counts n is carried from one window to the
    next: only the counts of the entering and the leaving character change.
    """

    def count(char: Column, within: Column) -> Column:
        return F.char_length(within) - F.char_length(F.replace(within, char, F.lit("")))

    def gain(n: Column) -> Column:
        return (n + 1) * F.log2(n + 1) - F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def change(i: Column) -> Column:
        shared = F.substring(text, F.greatest(i - window + 1, F.lit(1)), F.least(i, F.lit(window)) - 1)
        enters = gain(count(F.substring(text, i, F.lit(1)), shared))
        leaves = gain(count(F.substring(text, i - window, F.lit(1)), shared))
        return F.struct(i.alias("i"), F.when(i > window, enters - leaves).otherwise(enters).alias("by"))

    def step(state: Column, x: Column) -> Column:
        total = state["total"] + x["by"]
        low = F.when(x["i"] >= window, F.least(state["low"], total)).otherwise(state["low"])
        return F.struct(total.alias("total"), low.alias("low"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(math.inf).alias("low"))
    changes = F.transform(F.sequence(F.lit(1), F.char_length(text)), change)
    return F.aggregate(changes, start, step, lambda s: math.log2(window) - s["low"] / window)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """:func:`window_entropy` of a text of any length, in time that grows with the length.

    The text is read in pieces that overlap by one window less a character, so every
    window lies in one of them.
    """
    step = 10 * window
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{step + window - 1}}})).{{1,{step}}}"), F.lit(1))
    return F.array_max(F.transform(pieces, lambda piece: window_entropy(piece, window)))


def _is_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= value.rlike(pattern)
    limit = F.lit(math.inf)
    for pattern, bits in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    return F.when(allowed, F.lit(False)).otherwise(highest_entropy(value) >= limit)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (digest of the known patterns' ``kind:start:end`` list) and
    ``spans`` (that list with the random strings that overlap none of them, as kind
    ``entropy``). Positions are code points, the end exclusive. Null counts as
    empty and gives an empty list. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    for rank, (kind, pattern, group, least) in enumerate(KNOWN):
        rows = rows.withColumn(kind, _found(F.col("text"), pattern, group, least, rank, kind))
    rows = rows.withColumn("candidates", _found(F.col("text"), CANDIDATE, 0, WINDOW, len(KNOWN), "entropy"))
    base = F.array_sort(F.concat(*[kind for kind, *_ in KNOWN]))

    def apart(x: Column) -> Column:
        return ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))

    found = rows.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in KNOWN], base.alias("base"), "candidates")
    return found.select(
        "doc_id",
        *[f"n_{kind}" for kind, *_ in KNOWN],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", F.filter("candidates", lambda x: apart(x) & _is_random(x["value"]))))).alias("spans"),
    )
