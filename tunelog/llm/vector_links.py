"""Near-duplicate vectors, found with spherical-cap filters.

Filters are random directions with a product structure: each is a pair of code
words, one for either half of a rotated vector. Several rotations, each with books
of its own, even out how many filters a vector gets. A vector belongs to every filter
whose inner product with it passes a threshold, and these are listed from the
two short code books without trying all filters. Close vectors share filters far
more often than others do; those that share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.llm.groups import block_pairs, components, whole_groups
from tunelog.plans.tables import materialize

BOOKS = 8  # rotations
WORDS = 256  # code words per half; their pairs are the filters
CAP = 3.6  # threshold in standard deviations of a random inner product
BLOCK = 1024


@cache
def code_books(size: int, seed: int, words: int = WORDS) -> np.ndarray:
    """Two books of random code words, for either half of a rotated vector, as one array.

    Row ``k`` of book ``h`` is a direction in the full space, so that a vector's
    products with all code words are one matrix product.
    """
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    half = max(1, size // 2)
    books = np.zeros((2, words, size))
    for h, part in enumerate((slice(0, half), slice(half, size))):
        code = random.standard_normal((words, size))[:, part]
        code *= np.sqrt(code.shape[1]) / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12)
        books[h][:, part] = code
    return books @ rotation


def filters_of(vectors: np.ndarray, cap: float = CAP) -> list[np.ndarray]:
    """Sorted numbers of the filters that each unit vector belongs to.

    Only code words that can pass together with the best word of the other half
    are tried. In a rotation where a vector passes no filter it gets its best one.
    """
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for k in range(BOOKS):
        books = code_books(vectors.shape[1], k)
        first, second = vectors @ books[0].T, vectors @ books[1].T
        for own, a, b in zip(found, first, second, strict=True):
            limit = min(cap, a.max() + b.max())
            ahead, behind = np.flatnonzero(a >= limit - b.max()), np.flatnonzero(b >= limit - a.max())
            i, j = np.nonzero(a[ahead, None] + b[behind] >= limit)
            own.append(np.sort((k * WORDS + ahead[i]) * WORDS + behind[j]))
    return [np.concatenate(x).astype(np.int32) for x in found]


def _assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pd.DataFrame({"vec_id": rows["vec_id"], "filters": filters_of(vectors)})


def _compare(threshold: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "task"):
            sizes = group["embedding"].map(len)
            for _, rows in group.groupby(sizes) if sizes.nunique() > 1 else [(0, group)]:
                if len(rows) > 1 and (found := linked_rows(rows, threshold)) is not None:
                    yield found

    return compare


def linked_rows(rows: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Link counts and local components of vectors that share a filter.

    A pair that shares several filters is counted under the smallest one only.
    """
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    close = vectors @ vectors.T >= threshold
    np.fill_diagonal(close, False)
    blocks = rows["block"].to_numpy()
    if blocks.min() != blocks.max():
        close &= blocks[:, None] != blocks
    keep = np.flatnonzero(close.any(axis=1))
    if not len(keep):
        return None
    rows, close = rows.iloc[keep], close[np.ix_(keep, keep)]
    here = int(rows["filter"].iat[0])
    lists = [x[x < here] for x in rows["filters"]]
    values, places = np.unique(np.concatenate(lists), return_inverse=True)
    earlier = np.zeros((len(rows), len(values)), np.float32)
    earlier[np.repeat(np.arange(len(rows)), [len(x) for x in lists]), places] = 1
    close &= earlier @ earlier.T == 0
    ids = rows["vec_id"].to_numpy()
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(before, np.where(close, before, np.iinfo(np.int64).max).min(axis=1))
    return pd.DataFrame({"vec_id": ids, "n": close @ rows["copies"].to_numpy(), "root": roots}).query("n > 0")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more and group them by links.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable by links) and ``kept``
    (whether that is the vector itself). Null, empty and zero vectors and those
    with null or non-finite components link with nothing, nor do vectors of
    different lengths. Equal vectors are compared once and counted as often as
    they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    distinct = materialize(spark, usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct")
    filters = materialize(spark, distinct.select("vec_id", "embedding").mapInPandas(_assign, "vec_id long, filters array<int>"), "filters")
    members = filters.select("vec_id", F.explode("filters").alias("filter"))
    sizes = members.groupBy("filter").agg(F.count("*").alias("members")).where("members > 1")
    dealt = block_pairs(members, "filter", "vec_id", sizes, BLOCK)
    found = materialize(
        spark,
        dealt.join(distinct.join(filters, "vec_id"), "vec_id")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInPandas(_compare(threshold), "vec_id long, n long, root long"),
        "found",
    )
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    groups = (
        distinct.join(counts, "vec_id", "left")
        .join(roots, F.col("vec_id") == F.col("member"), "left")
        .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "vec_id").alias("group"))
    )
    return (
        vectors.select("vec_id", "embedding")
        .join(groups, "embedding", "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
