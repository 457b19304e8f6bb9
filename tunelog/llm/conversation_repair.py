"""Repair of conversations with lost, repeated, cut or wrongly attributed turns.

A good conversation is empty or has an optional system turn, then pairs of a
user and an assistant turn. Turns are kept, given another role, deleted or
inserted so that the total cost is least.

What a run of turns can do is a table: from each state of a conversation to each
state, the cheapest edits. Tables of neighbouring runs combine to that of both
together. Turns differ only in their role and fault, so the same runs occur in
very many conversations: frequent neighbours become a symbol of their own, again
and again, and each symbol's table is computed once for all conversations. As
tables combine in any grouping, a conversation of any length is cut into parts
that different tasks work on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelog.plans.tables import materialize
from tunelog.session import ship_with_tasks

ship_with_tasks(__name__)

#: Costs of edits. A cut turn that stays costs ``CUT`` on top.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5

ROLES = ("s", "u", "a", "")  # initials of roles that a good conversation has; the last stands for all others
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES, GOOD_ENDS = range(4), (0, 3)
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

_MOST_SYMBOLS = 20_000

# Edits are letters or a pair of earlier edits, so that tables share them instead of copying text.
Edits = str | tuple
Table = dict[tuple[int, int], tuple[int, Edits]]


def letters(edits: Edits) -> str:
    """Initials of all edits in order."""
    waiting, out = [edits], []
    while waiting:
        top = waiting.pop()
        if isinstance(top, str):
            out.append(top)
        else:
            waiting += (top[1], top[0])
    return "".join(out)


def _offer(table: Table, states: tuple[int, int], cost: int, edits: Edits) -> None:
    """Take edits into a table if they are cheaper, or as cheap and first in the alphabet."""
    known = table.get(states)
    if known is None or cost < known[0] or (cost == known[0] and letters(edits) < letters(known[1])):
        table[states] = (cost, edits)


def combined(left: Table, right: Table) -> Table:
    """Cheapest edits of two neighbouring runs together."""
    out: Table = {}
    for (start, middle), (cost, edits) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, others = right[middle, end]
                _offer(out, (start, end), cost + more, (edits, others))
    return out


def _insertions() -> Table:
    """Turns inserted between two others: at most one user and one assistant turn are ever worth it."""
    one: Table = {(q, q): (0, "") for q in STATES}
    for (state, role), after in _AFTER.items():
        if role != "s":
            _offer(one, (state, after), INSERT, "I")
    return combined(one, one)


def turn_table(role: str, fault: int) -> Table:
    """What one turn can do, with turns inserted before it."""
    edits: Table = {(q, q): (DELETE, "D") for q in STATES}
    if fault in (FINE, TRUNCATED):
        extra = CUT if fault == TRUNCATED else 0
        for (state, other), after in _AFTER.items():
            if other == role:
                _offer(edits, (state, after), KEEP + extra, "K")
            elif other != "s":
                _offer(edits, (state, after), REROLE + extra, "R")
    return combined(_insertions(), edits)


class Grammar:
    """Symbols for runs of turns, each with its table."""

    def __init__(self) -> None:
        self.tables = [turn_table(role, fault) for role in ROLES for fault in range(4)]
        self.names: dict[tuple[int, int], int] = {}

    def name(self, left: int, right: int) -> int:
        """The symbol of two neighbouring ones."""
        if (left, right) not in self.names:
            self.names[left, right] = len(self.tables)
            self.tables.append(combined(self.tables[left], self.tables[right]))
        return self.names[left, right]

    def shorten(self, symbols: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the most frequent neighbours within an owner by one symbol until none occur twice."""
        while len(symbols) > 1:
            inside = np.flatnonzero(owners[1:] == owners[:-1])
            pairs, counts = np.unique(symbols[inside] << 32 | symbols[inside + 1], return_counts=True)
            if not len(pairs) or counts.max() < 2:
                break
            left, right = divmod(int(pairs[counts.argmax()]), 1 << 32)
            hits = inside[(symbols[inside] == left) & (symbols[inside + 1] == right)]
            # In a run of one symbol every other pair counts, as they overlap.
            runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            hits = hits[(np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))) % 2 == 0]
            symbols[hits] = self.name(left, right)
            symbols, owners = np.delete(symbols, hits + 1), np.delete(owners, hits + 1)
        return symbols, owners


_PARTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("place", pa.int64()),
        ("first", pa.int64()),
        ("last", pa.int64()),
        ("illegal", pa.int64()),
        ("costs", pa.list_(pa.int64())),
        ("edits", pa.list_(pa.string())),
    ]
)


def _part_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part of a conversation, with its table, from turns in order."""
    grammar = Grammar()
    for batch in batches:
        if not len(batch):
            continue
        if len(grammar.tables) > _MOST_SYMBOLS:
            grammar = Grammar()
        ids = np.stack([pc.fill_null(batch["conv_id"], 0).to_numpy(), pc.is_null(batch["conv_id"]).to_numpy(False)])
        new = np.append(True, (ids[:, 1:] != ids[:, :-1]).any(axis=0))
        owners, firsts = np.cumsum(new) - 1, np.flatnonzero(new)
        symbols = batch["symbol"].to_numpy().astype(np.int64)
        roles = symbols // 4
        wrong = np.append(illegal(roles[:-1], roles[1:]) & ~new[1:], False)
        short, short_owners = grammar.shorten(symbols, owners)
        costs, edits = [], []
        for _, places in groupby(range(len(short)), key=short_owners.__getitem__):
            table = reduce(combined, (grammar.tables[short[i]] for i in places))
            cells = [table.get((p, q), (None, None)) for p in STATES for q in STATES]
            costs.append([cost for cost, _ in cells])
            edits.append([None if text is None else letters(text) for _, text in cells])
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"].take(pa.array(firsts)),
                batch["place"].take(pa.array(firsts)),
                pa.array(roles[firsts]),
                pa.array(roles[np.append(firsts[1:], len(new)) - 1]),
                pa.array(np.add.reduceat(wrong.astype(np.int64), firsts)),
                pa.array(costs, pa.list_(pa.int64())),
                pa.array(edits, pa.list_(pa.string())),
            ],
            schema=_PARTS,
        )


def illegal(role: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Whether neighbouring roles, numbered as in ``ROLES``, can't follow each other."""
    return ~np.isin(role * 4 + following, [ROLES.index(a) * 4 + ROLES.index(b) for a, b in ("su", "ua", "au")])


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Rows of each conversation in turn, read as they come."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


_AUDITS = pa.schema([("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of whole conversations from the tables of their parts in order."""

    def audits() -> Iterator[tuple]:
        for conversation, parts in _by_conversation(batches):
            wrong, last, total = 0, None, {(0, 0): (0, "")}
            for part in parts:
                cells = zip(part["costs"], part["edits"], strict=True)
                table = {divmod(i, 4): cell for i, cell in enumerate(cells) if cell[0] is not None}
                wrong += part["illegal"] + (last is not None and bool(illegal(np.array(last), np.array(part["first"]))))
                last, total = part["last"], combined(total, table)
            end: Table = {}
            for (_, state), (cost, edits) in combined(total, _insertions()).items():
                if state in GOOD_ENDS:
                    _offer(end, (0, 0), cost, edits)
            yield conversation, wrong, end[0, 0][0], letters(end[0, 0][1])

    return _batches(audits(), _AUDITS)


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns. The first row of a conversation holds its edits as text."""

    def turns() -> Iterator[tuple]:
        for conversation, rows in _by_conversation(batches):
            audit, done, place, role = next(rows)["text"], 0, 0, ""
            for row in chain(rows, [None]):
                while done < len(audit) and audit[done] == "I":
                    role = "assistant" if role.startswith("u") else "user"
                    yield conversation, place, role, ""
                    done, place = done + 1, place + 1
                if row is None:
                    break
                edit, done = audit[done], done + 1
                if edit != "D":
                    role = row["role"] if edit == "K" else "assistant" if role.startswith("u") else "user"
                    yield conversation, place, role, row["text"]
                    place += 1

    return _batches(turns(), _REPAIRED)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conversation, turns in _by_conversation(batches):
            digest = hashlib.sha256()
            for turn in turns:
                digest.update(("\n" * (turn["place"] > 0) + f"{turn['role']}:{turn['text']}").encode())
            yield conversation, digest.hexdigest()

    return _batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as one ``role:text`` per line: ``conv_id`` and ``sha256``.

    Takes the turns as :func:`repair` returns them and reads each conversation as a stream.
    """
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")


def _role_number(role: Column) -> Column:
    number = F.lit(ROLES.index(""))
    for i, initial in enumerate(ROLES[:-1]):
        number = F.when(role.startswith(initial), i).otherwise(number)
    return number


def _in_order(conversations: DataFrame) -> DataFrame:
    """All turns, written in order of conversation and turn, with ``place`` growing in that order."""
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    # Splitters hold the beginning of a text only, so that they stay small.
    dealt = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    ordered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text")
    return materialize(turns.sparkSession, ordered.withColumn("place", F.monotonically_increasing_id()), "turns")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the repaired turns.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    ``turn``, nulls first, and those with the same number by role and text. Null roles and texts
    count as empty, and rows without ``conv_id`` as one conversation. A turn is at fault if it is
    blank, repeats an earlier turn's role and text, or doesn't end with a full stop, exclamation or
    question mark; the first of these counts.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbouring roles that can't follow each other), ``cost`` and ``audit``: the initials of
    the edits (keep, rerole, delete, insert) in order, the first in the alphabet of the cheapest ones. The
    repaired turns have ``conv_id``, ``place``, ``role`` and ``text``, in order within a conversation. An
    empty table gives empty results.
    """
    spark = conversations.sparkSession
    turns = _in_order(conversations)
    first = turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    end = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(FINE)
    )
    marked = (
        turns.select(
            "conv_id", "turn", "place", _role_number(F.col("role")).alias("role"), (end == "").alias("blank"),
            (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        )
        .join(first.select("place", F.lit(True).alias("new")), "place", "left")
        .select("conv_id", "turn", "place", "role", fault.alias("fault"))
    )
    marked = materialize(spark, marked, "faults")
    parts = (
        marked.select("conv_id", "place", (F.col("role") * 4 + F.col("fault")).alias("symbol"))
        .repartitionByRange("place")
        .sortWithinPartitions("place")
        .mapInArrow(
            _part_tables,
            "conv_id long, place long, first long, last long, illegal long, costs array<long>, edits array<string>",
        )
    )
    audits = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_audits, "conv_id long, illegal long, cost long, audit string")
    )
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *[
            F.count_if(F.col("fault") == fault).alias(name)
            for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))
        ],
    )
    report = audits.join(counts, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    report = materialize(spark, report, "repairs")
    edits = report.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    repaired = (
        edits.union(turns.select("conv_id", "place", "role", "text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_apply, "conv_id long, place long, role string, text string")
    )
    return report, repaired
