"""Balanced shards by Karmarkar-Karp differencing.

Groups of rows that must stay together are dealt to a fixed number of shards
so that the shards' sizes come out nearly equal.  Differencing keeps a set of
partial partitions, each with one size per shard, and repeatedly combines the
two with the largest spread, the largest part of one with the smallest of the
other.

A partial partition is itself only a list of sizes, so the work is a tree:
tasks difference some thousands of groups each, then their partial partitions
are differenced in the same way, until one is left.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tables import fresh, numbered, quoted
from jobtide.session import materialize

#: Partial partitions that one task combines.
PER_TASK = 20_000


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (one row each, one size per shard) into one.

    Returns the places (row i, column j: where part j of partial partition i
    goes) and the combined sizes.
    """
    n, k = parts.shape
    sizes = [*parts]
    joined: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    heap = [(int(p.min() - p.max()), i) for i, p in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        down = np.argsort(-sizes[a], kind="stable")
        up = np.argsort(sizes[b], kind="stable")
        both = sizes[a][down] + sizes[b][up]
        sizes[a] = sizes[b] = None
        sizes.append(both)
        joined.append((a, b, down, up))
        heapq.heappush(heap, (int(both.min() - both.max()), len(sizes) - 1))
    places = [None] * len(sizes)
    places[-1] = np.arange(k, dtype=np.int32)
    for c in range(len(joined) - 1, -1, -1):
        a, b, down, up = joined[c]
        for child, order in ((a, down), (b, up)):
            places[child] = np.empty(k, np.int32)
            places[child][order] = places[n + c]
        places[n + c] = None
    return np.array(places[:n], np.int32).reshape(n, k), sizes[-1]


def _combine(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable")  # the same result whatever order the rows arrive in
        sizes = np.zeros((len(pdf), k), np.int64)
        for i, own in enumerate(pdf["sizes"]):
            sizes[i, : len(own)] = own
        places, total = difference(sizes)
        used = [p[: len(own)] for p, own in zip(places, pdf["sizes"])]
        first = np.arange(len(pdf)) == 0
        return pd.DataFrame({
            "id": pdf["id"], "parent": pdf["parent"], "places": used,
            "total": [total if f else None for f in first],
        })

    return run


def balance_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Shard for each group: from (id long, size long) to (id, shard int).

    Differencing runs level by level; each level leaves one partial partition
    per task, so the number of levels is the logarithm of the number of
    groups to the base `PER_TASK`.  An empty table gives an empty result.
    """
    left = groups.count()
    nodes = groups.select("id", F.array("size").alias("sizes"))
    levels: list[DataFrame] = []
    while True:
        tasks = -(-max(left, 1) // PER_TASK)
        dealt = nodes.withColumn("parent", F.pmod(F.xxhash64(F.lit(len(levels)), "id"), F.lit(tasks)))
        done = dealt.groupBy("parent").applyInPandas(
            _combine(shards), "id long, parent long, places array<int>, total array<long>"
        )
        levels.append(materialize(done, f"level{len(levels)}"))
        if tasks == 1:
            break
        nodes = levels[-1].filter(F.col("total").isNotNull()).select(F.col("parent").alias("id"), F.col("total").alias("sizes"))
        left = tasks
    # Downwards: where a part of a partial partition ends up, given where its parent's parts do.
    placed = levels[-1].select("id", "places")
    for level in reversed(levels[:-1]):
        above = placed.select(F.col("id").alias("parent"), F.col("places").alias("final"))
        placed = level.join(above, "parent").select("id", F.expr("transform(places, p -> final[p])").alias("places"))
    return placed.select("id", F.col("places")[0].alias("shard"))


def shard_rows(df: DataFrame, shards: int, size: Column, group: Column, key: str = "doc_id") -> DataFrame:
    """`df` with `shard` (0 .. shards-1) and `slot` (gapless from 0 within the shard).

    `size` is what is balanced and must not be null; rows with equal `group`
    (a 64-bit hash; null counts as a value) share a shard.  A group is never
    split, so one larger than a shard's fair part makes its shard larger.
    Columns of `df` named like the new ones are refused.
    """
    if {"shard", "slot"} & {c.lower() for c in df.columns}:
        raise ValueError("the table already has a column shard or slot")
    own, group_id = fresh(df, "own_size", "group_id")
    rows = df.withColumn(own, size).withColumn(group_id, F.coalesce(group, F.lit(0)).cast("long"))
    groups = rows.groupBy(F.col(group_id).alias("id")).agg(F.sum(own).alias("size"), F.count(F.lit(1)).alias("n"))
    groups = materialize(groups, "groups")
    count = groups.agg(F.sum("n")).first()[0] or 0
    placed = rows.join(balance_groups(groups.select("id", "size"), shards).withColumnRenamed("id", group_id), group_id)
    out = numbered(placed, "shard", [key, group_id], "slot", count)
    return out.select(*[F.col(quoted(c)) for c in df.columns], "shard", "slot")
