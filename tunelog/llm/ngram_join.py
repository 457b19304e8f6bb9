"""Documents whose word n-gram sets overlap, found by a forest of prefix trees.

Each document is a set of hashed word n-grams. Under a global order of all
n-grams a set is a path in a prefix tree, and sets that agree in their first
members share the upper part of the path. One order would miss pairs that differ
early, so the sets are filed under many random orders: two sets of Jaccard
similarity s agree in the first three members of an order with a probability
near s**3, and at 0.75 the chance of never meeting in 48 orders is about 1e-10.
Each subtree is then joined exactly: its sets are put into one common order and
walked depth-first, sharing overlaps and leaving out branches that can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.llm.groups import BROADCAST_ROWS, components, whole_groups
from tunelog.llm.words import chunks, mixed, shingle_sets
from tunelog.plans.tables import materialize

ORDERS = 48
PATH = 3
EXHAUSTIVE = 8  # sets up to this size are filed under every path they can have
WEIGHT = 1024  # a set weighs 1 for each so many members, so that long texts count for more
SUBTREE = 1024  # weight of the sets in a block
REPRESENTATIVES = 16
_SALTS = mixed(np.arange(1, ORDERS + 1, dtype=np.uint64))


def path_keys(members: np.ndarray) -> np.ndarray:
    """Names of the subtrees a set belongs to: its first ``PATH`` members in each order."""
    if len(members) <= PATH:
        return mixed(members.sum(dtype=np.uint64, keepdims=True)) if len(members) else members
    if len(members) <= EXHAUSTIVE:
        return mixed(np.array([sum(map(int, x)) & (2**64 - 1) for x in combinations(members, PATH)], np.uint64))
    found = []
    step = max(1, (1 << 20) // len(members))
    for start in range(0, ORDERS, step):
        ranks = (members[None, :] ^ _SALTS[start : start + step, None]) * np.uint64(0x9E3779B97F4A7C15)
        ranks ^= ranks >> np.uint64(32)
        found.append(members[np.argpartition(ranks, PATH - 1, axis=1)[:, :PATH]].sum(axis=1, dtype=np.uint64))
    return np.unique(mixed(np.concatenate(found)))


def _file_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunks(batch["text"]):
            sets = list(shingle_sets(batch["text"][start:stop]))
            sums = [(mixed(x ^ np.uint64(7)).sum(dtype=np.uint64), mixed(x ^ np.uint64(11)).sum(dtype=np.uint64)) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"][start:stop],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([np.array(x).tobytes() if len(s) else None for x, s in zip(sums, sets, strict=True)], pa.binary()),
                    pa.array([path_keys(x).view(np.int64) for x in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "keys"],
            )


def _sets_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunks(batch["text"]):
            sets = [x.tobytes() for x in shingle_sets(batch["text"][start:stop])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], pa.array(sets, pa.binary())], ["doc_id", "members"])


def enough(overlap: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether intersections reach ``percent`` hundredths of the unions."""
    return 100 * overlap >= percent * (size + sizes - overlap)


class PrefixTree:
    """Sets filed as paths under one order of all members, those held most often first.

    Sorted paths that begin alike stand together, so a subtree is a range of sets.
    Members that only one set holds end no path, as they add nothing to an overlap.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        ends = np.cumsum([len(x) for x in sets])
        _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.span = int((counts > 1).sum()) + 1
        paths = [np.sort(x[x < self.span - 1]) for x in np.split(rank[inverse], ends[:-1])]
        self.order = np.array(sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes()))
        self.paths = [paths[i] for i in self.order]
        self.lengths = np.array([len(x) for x in self.paths])
        self.ends = np.cumsum(self.lengths)
        self.shared = np.array([_common_prefix(a, b) for a, b in pairwise(self.paths)], np.int64)
        owners = np.repeat(np.arange(len(sets)), self.lengths)
        members = np.concatenate(self.paths)
        self.places = owners * self.span + members
        self.holders = owners[np.argsort(members, kind="stable")]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(members, minlength=self.span))])

    def overlaps(self, members: np.ndarray) -> np.ndarray:
        """How many of ``members`` each set holds."""
        sizes = self.first[members + 1] - self.first[members]
        skipped = np.repeat(self.first[members] - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.holders[skipped + np.arange(len(skipped))], minlength=len(self.paths))

    def neighbour_overlaps(self) -> np.ndarray:
        """Overlap of each set with the next one."""
        met = np.isin(self.places + self.span, self.places, assume_unique=True)
        return np.bincount(self.places[met] // self.span, minlength=len(self.paths))[:-1]

    def left(self, which: np.ndarray, path: np.ndarray, depth: int) -> np.ndarray:
        """How many members of each set ``which`` come after the first ``depth`` steps of a path."""
        if not depth:
            return self.lengths[which]
        return self.ends[which] - np.searchsorted(self.places, which * self.span + path[depth - 1], "right")


def subtree_links(ids: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect members of different components, all that connectivity needs.

    Neighbours in the tree are linked first, which settles most groups of near copies.
    The tree is then walked depth-first. A subtree inherits the overlaps of its common
    path with the sets that it may still link with. Those that can't reach the threshold
    with the members to come are left out, and when none remains, the whole subtree is.
    """
    sizes = np.array([len(x) for x in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(int(ids[0]), int(ids[1]))] if enough(common, sizes[0], sizes[1], percent) else []
    tree, links = PrefixTree(sets), []
    ids, sizes, labels = ids[tree.order], sizes[tree.order], labels[tree.order]

    def connect(i: int, j: int) -> None:
        if labels[i] != labels[j]:
            links.append((int(ids[i]), int(ids[j])))
            labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])

    for i in np.flatnonzero(enough(tree.neighbour_overlaps(), sizes[:-1], sizes[1:], percent)):
        connect(i, i + 1)
    subtrees = [(0, len(sets), 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while subtrees:
        low, high, depth, others, overlap = subtrees.pop()
        path, own = tree.paths[low], labels[low:high]
        possible = overlap + np.minimum(tree.lengths[low:high].max() - depth, tree.left(others, path, depth))
        hopeful = enough(possible, sizes[low:high].min(), sizes[others], percent) & (others < high)
        if (own == own[0]).all():
            hopeful &= labels[others] != own[0]
        if not hopeful.any():
            continue
        others, overlap = others[hopeful], overlap[hopeful]
        branches = tree.shared[low : high - 1]
        end = int(branches.min()) if len(branches) else len(path)
        if end > depth:
            overlap = overlap + tree.overlaps(path[depth:end])[others]
        if high - low == 1:
            for j in others[enough(overlap, sizes[low], sizes[others], percent)]:
                connect(low, j)
        else:
            cuts = [low, *(np.flatnonzero(branches == end) + low + 1).tolist(), high]
            subtrees += [(a, b, end, others, overlap) for a, b in pairwise(cuts)]
    return links


def _common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def _join_subtrees(percent: int):
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "task"):
            sets = [np.frombuffer(x, np.uint64) for x in group["members"]]
            links = subtree_links(group["doc_id"].to_numpy(), sets, group["root"].to_numpy(), percent)
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    return join


def _unsettled(labelled: DataFrame) -> DataFrame:
    """Members of the subtrees that hold several components, once for equal groups of members."""
    trees = (
        labelled.groupBy("key")
        .agg(
            F.count("*").alias("members"),
            F.sum("weight").alias("load"),
            F.min("root").alias("low"),
            F.max("root").alias("high"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"),
        )
        .where("low < high")
    )
    once = trees.groupBy("who", "members").agg(F.min(F.struct("key", "load")).alias("tree"))
    return labelled.join(once.select("tree.*", "members"), "key")


def deal_blocks(members: DataFrame) -> DataFrame:
    """Deal each member to one block of its subtree, and a few representatives to all blocks."""
    blocks = F.ceil(F.col("load") / SUBTREE).cast("int")
    everywhere = F.pmod(F.xxhash64("doc_id", "key"), "members") < REPRESENTATIVES
    own = F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    return members.withColumn("block", F.explode(F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(own))).select(
        F.xxhash64("key", "block").alias("task"), "doc_id", "root"
    )


def deal_apart(members: DataFrame) -> DataFrame:
    """Deal members so that any two of different components meet in some task.

    Those of a large subtree's main component needn't meet each other: each is dealt
    once for every block of the members outside it, which are few among near copies.
    """
    large = members.where(F.col("load") > SUBTREE).groupBy("key", "root").agg(F.sum("weight").alias("part"))
    main = large.groupBy("key").agg(F.max(F.struct("part", "root")).alias("main"))
    inner = F.coalesce(F.ceil(F.col("main.part") / SUBTREE), F.lit(0)).cast("int")
    outer = F.ceil((F.col("load") - F.coalesce("main.part", F.lit(0))) / SUBTREE).cast("int")
    settled = F.coalesce(F.col("root") == F.col("main.root"), F.lit(False))
    place = F.xxhash64("doc_id")
    return (
        members.join(main, "key", "left")
        .withColumn("block", F.when(settled, outer + F.pmod(place, inner)).otherwise(F.pmod(place, outer)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(settled, outer).otherwise(outer + inner) - 1)))
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "doc_id", "root")
    )


def _links(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components, found by the tasks that the members were dealt to."""
    return (
        dealt.join(sets, "doc_id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInPandas(_join_subtrees(percent), "a long, b long")
    )


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by an n-gram Jaccard similarity of ``percent`` hundredths or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    reachable by links. Words are lower-cased in A-Z; sets hold five-word runs, or
    the whole sequence of a shorter text. Null, empty and blank texts have no set
    and stand alone. Other columns are ignored. Documents of equal sets enter the
    join once. An eighth of the subtrees, joined in blocks, settles most components.
    All subtrees that still hold more than one are then joined in full.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    filed = materialize(spark, texts.mapInArrow(_file_sets, "doc_id long, n_shingles long, digest binary, keys array<long>"), "filed")
    firsts = filed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = materialize(spark, filed.join(firsts, "digest", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "copies")
    weight = F.ceil(F.col("n_shingles") / WEIGHT).alias("weight")
    keys = filed.join(copies.where("doc_id = first").select("doc_id"), "doc_id").select("doc_id", weight, F.explode("keys").alias("key"))
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    paths = materialize(spark, keys.join(crowded, "key"), "paths")
    wanted = materialize(spark, paths.select("doc_id").distinct(), "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sets = materialize(spark, texts.join(wanted, "doc_id").mapInArrow(_sets_only, "doc_id long, members binary"), "sets")
    alone = wanted.select("doc_id", F.col("doc_id").alias("root"))
    first = deal_blocks(_unsettled(paths.where("key % 8 = 0").join(alone, "doc_id")))
    early = materialize(spark, _links(first, sets, percent), "early")
    settled = components(early)
    roots = alone.join(settled, F.col("doc_id") == F.col("member"), "left").select("doc_id", F.coalesce(settled["root"], "doc_id").alias("root"))
    apart = materialize(spark, _unsettled(paths.join(materialize(spark, roots, "roots"), "doc_id")), "apart")
    late = _links(deal_apart(apart), sets, percent)
    final = components(early.union(late))
    return copies.join(final, F.col("first") == F.col("member"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first").alias("component_id")
    )
