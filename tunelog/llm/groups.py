"""Work on groups of rows too large or too many for one call each.

Hot groups are cut into blocks whose pairs are compared by separate tasks, and
links found by different tasks are joined to components with bounded state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog.plans.tables import materialize

BROADCAST_ROWS = 1 << 20


def block_pairs(members: DataFrame, key: str, member: str, sizes: DataFrame, limit: int) -> DataFrame:
    """Deal the members of each group to tasks that hold about 2 * ``limit`` of them at most.

    ``sizes`` has one row per group with its ``members`` count. A group of up to
    ``limit`` members is one task. A larger one is cut into blocks by a hash of
    the member, and each pair of blocks is a task, so every two members meet
    in some task and no task grows with the group. Adds ``task`` and ``block``.
    """
    blocks = F.ceil(F.col("members") / limit).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sizes, key)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumn("task", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
        .drop("members", "blocks", "other")
    )


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among the dropped ones.

    The ids are written and counted first: up to ``BROADCAST_ROWS`` go to every task,
    so that texts stay where they are; more are joined by a shuffle.
    """
    ids = materialize(docs.sparkSession, dropped.select("doc_id"), "dropped")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, "doc_id", "left_anti").select(docs.columns)


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Groups of rows from batches sorted by ``key``; a group may span batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(batch)]
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            part = batch.iloc[start:stop]
            if held and held[0][key].iat[0] != part[key].iat[0]:
                yield held[0] if len(held) == 1 else pd.concat(held)
                held = []
            held.append(part)
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held)


def components(links: DataFrame) -> DataFrame:
    """Smallest member reachable from each linked member: columns ``member`` and ``root``.

    ``links`` has the long columns ``a`` and ``b``. Links are redirected to ever
    smaller neighbours, in turn for the larger and the smaller neighbours of a
    member, until they form stars. Only counts leave the cluster, and the number
    of links never grows.
    """
    spark = links.sparkSession
    now = materialize(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = materialize(spark, small.where("a <> b").distinct(), "links")
    roots = now.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("member"), F.col("b").alias("root")).union(roots)
