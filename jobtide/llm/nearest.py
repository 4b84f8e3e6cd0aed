"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Each of a few tables hashes a unit vector by projecting it on random Gaussian
directions and cutting every projection into steps; a vector's steps name its
bucket.  A near neighbour often falls just across a step's edge, so a query
also visits perturbed buckets, in order of estimated success: the sum of
squared distances from the query's projections to the edges it would cross.

Buckets are dealt over the tasks, and a frequent bucket over several.  A query
travels once to each task that holds buckets it visits.  All candidates found
there are compared exactly, and each task returns only its best few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.tables import task_count
from jobtide.session import materialize

TABLES = 4
DIRECTIONS = 6
#: Width of a step, in standard deviations of a projection.
STEP = 1.4
#: Buckets a query visits in each table.
PROBES = 400
#: Vectors of one bucket that one task holds.
SLICE = 20_000
_BASE = 64


class Hasher:
    """The random directions and offsets of all tables, and the buckets they give."""

    def __init__(self, size: int, seed: int):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(TABLES, size, DIRECTIONS))
        self.offsets = rng.random((TABLES, DIRECTIONS)) * STEP
        self.moves = np.array([*product((0, -1, 1), repeat=DIRECTIONS)])
        self.places = _BASE ** np.arange(DIRECTIONS)

    def _steps(self, unit: np.ndarray, table: int) -> np.ndarray:
        return (unit @ self.directions[table] + self.offsets[table]) / STEP + _BASE // 2

    def bucket(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Each vector's own bucket; tables have separate numbers."""
        return np.floor(self._steps(unit, table)).astype(np.int64) @ self.places + table * _BASE**DIRECTIONS

    def visits(self, unit: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Each query's most promising buckets, best first."""
        steps = self._steps(unit, table)
        into = steps - np.floor(steps)
        cost = (into**2) @ (self.moves == -1).T + ((1 - into) ** 2) @ (self.moves == 1).T
        best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        return self.bucket(unit, table)[:, None] + (self.moves @ self.places)[best]


def _unit(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision."""
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _own_parts(buckets: np.ndarray, ids: np.ndarray, slices: dict[int, int], tasks: int) -> np.ndarray:
    """The task of each vector under its bucket."""
    part = buckets * 2_654_435_761 % 4_294_967_291
    for b, n in slices.items():
        part = np.where(buckets == b, part + ids % 1_000_003 % n, part)
    return part % tasks


_ROW = "part int, own_bucket long, buckets array<long>, id long, vector array<double>"


def _place_vectors(hasher: Hasher, slices: dict[int, int], tasks: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                unit, ids = _unit(rows["vector"]), rows["id"].to_numpy()
                for table in range(TABLES):
                    own = hasher.bucket(unit, table)
                    yield pd.DataFrame({"part": _own_parts(own, ids, slices, tasks), "own_bucket": own, "buckets": None, "id": ids, "vector": [*unit]})

    return run


def _place_queries(hasher: Hasher, slices: dict[int, int], tasks: int, probes: int):
    """A query once for each task that holds buckets it visits; without probes it visits every vector of the first table."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A frequent bucket's slices lie where its vectors were placed.
        split = {b: _own_parts(np.full(n, b), np.arange(n), {b: n}, tasks) for b, n in slices.items()}
        for rows in batches:
            out = []
            unit = _unit(rows["vector"]) if len(rows) else []
            for at in range(0, len(rows), 500):
                some = unit[at : at + 500]
                visited = np.concatenate([hasher.visits(some, t, probes) for t in range(TABLES)], axis=1) if probes else None
                for i, own in enumerate(some):
                    query = int(rows["id"].iloc[at + i])
                    if not probes:
                        out += [(p, None, [], query, own) for p in range(tasks)]
                        continue
                    part = _own_parts(visited[i], np.zeros(1, np.int64), {}, tasks)
                    more = [(b, p) for b in set(visited[i].tolist()) & split.keys() for p in split[b]]
                    bucket = np.append(visited[i], [b for b, _ in more]).astype(np.int64)
                    part = np.append(part, [p for _, p in more]).astype(np.int64)
                    order = np.argsort(part, kind="stable")
                    cuts = np.flatnonzero(np.diff(part[order])) + 1
                    out += [(int(part[g[0]]), None, np.unique(bucket[g]), query, own) for g in np.split(order, cuts)]
            yield pd.DataFrame(out, columns=["part", "own_bucket", "buckets", "id", "vector"])

    return run


def _search(k: int):
    """Compare the queries and vectors that met in one task; the best `k` for each query."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        got = [b for b in batches if len(b)]
        rows = pd.concat(got) if got else pd.DataFrame(columns=["own_bucket"])
        asked = rows["own_bucket"].isna()
        queries, rows = rows[asked], rows[~asked]
        if not len(queries) or not len(rows):
            return
        rows = rows.sort_values(["own_bucket", "id"])
        bucket, ids = rows["own_bucket"].to_numpy(np.int64), rows["id"].to_numpy(np.int64)
        vectors, asking = np.stack(rows["vector"].to_numpy()), np.stack(queries["vector"].to_numpy())
        names = queries["id"].to_numpy(np.int64)
        wanted = [np.asarray(b, np.int64) for b in queries["buckets"]]
        who = np.repeat(np.arange(len(queries)), [len(b) for b in wanted])
        where = np.concatenate(wanted)
        order = np.argsort(where, kind="stable")
        who, where = who[order], where[order]
        everywhere = np.flatnonzero([not len(b) for b in wanted])
        q, v, s = [], [], []
        start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        for a, b in zip(start, np.append(start[1:], len(bucket))):
            visitors = who[np.searchsorted(where, bucket[a]) : np.searchsorted(where, bucket[a], side="right")]
            if bucket[a] < _BASE**DIRECTIONS and len(everywhere):
                visitors = np.concatenate([visitors, everywhere])
            for at in range(0, len(visitors), 1_000):
                some = visitors[at : at + 1_000]
                near = asking[some] @ vectors[a:b].T
                near[names[some][:, None] == ids[None, a:b]] = -9
                take = min(2 * k + 2, b - a)
                best = np.argpartition(-near, take - 1, axis=1)[:, :take]
                q.append(np.repeat(some, take))
                v.append(a + best.ravel())
                s.append(np.take_along_axis(near, best, axis=1).ravel())
        if not q:
            return
        q, v, s = np.concatenate(q), np.concatenate(v), np.concatenate(s)
        good = s > -8
        q, v = q[good], v[good]
        # One order of summation for every pair, so equal vectors tie exactly.
        s = np.concatenate([(asking[q[i : i + 50_000]] * vectors[v[i : i + 50_000]]).sum(axis=1) for i in range(0, len(q), 50_000)] or [np.zeros(0)])
        found = pd.DataFrame({"query_id": names[q], "vec_id": ids[v], "score": s}).drop_duplicates(["query_id", "vec_id"])
        yield found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    return run


def _usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.filter("id is not null and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", probes: int = PROBES, seed: int = 1) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` nearest other vectors found, by cosine.

    Ranks start at 1; equal scores rank by smaller id.  Every vector is
    indexed.  Null and zero vectors and those with a null or non-finite
    component take no part, nor do vectors of another length than most
    queries'.  A query that finds fewer than `k` in its buckets is compared
    with all vectors.  Repeated ids are kept as one candidate each.
    """
    spark = vectors.sparkSession
    asked, rows = _usable(queries, key, vector).dropDuplicates(["id"]), _usable(vectors, key, vector)
    usual = asked.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("vector") == usual.n
    asked = asked.filter(fits)
    # Of equal vectors only the k+1 smallest ids can be among a query's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    few = rows.filter(fits).withColumn("n", F.dense_rank().over(copies)).filter(F.col("n") <= k + 1).drop("n")
    rows = materialize(few.dropDuplicates(["id", "vector"]), "vectors")
    hasher = Hasher(usual.n, seed)
    tasks = task_count(spark, rows.count() * TABLES, 50_000)
    # The steps' width bounds the number of buckets, whatever the number of vectors; only frequent ones come here.
    placed = rows.mapInPandas(_place_vectors(hasher, {}, tasks), _ROW)
    slices = {r[0]: -(-r[1] // SLICE) for r in placed.groupBy("own_bucket").count().filter(F.col("count") > SLICE).collect()}
    placed = rows.mapInPandas(_place_vectors(hasher, slices, tasks), _ROW)

    def search(some: DataFrame, visits: int) -> DataFrame:
        met = placed.union(some.mapInPandas(_place_queries(hasher, slices, tasks, visits), _ROW))
        found = met.repartitionById(tasks, F.col("part")).mapInPandas(_search(k), "query_id long, vec_id long, score double").distinct()
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = materialize(search(asked, probes), "found")
    served = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = materialize(asked.join(served, "id", "left_anti"), "short")
    if short.isEmpty():
        return found
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(search(short, 0))
