"""Hard negatives for contrastive training, found exactly by inner product.

Anchors are clustered by direction.  For one cluster, every candidate has an
upper bound on its product with any member: the candidate's length times the
cosine of the smallest angle that any member can have to it.  Candidates are
sorted by that bound once for the whole cluster, and each member walks the
shared list until the bound shows that nothing further on can be of use to it.

The walk is spread over a grid of tasks: groups of clusters in one direction,
blocks of candidates in the other.  A candidate only travels to groups in which
some member may still need it; what members need is known beforehand from a
first walk over a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.best import Best
from jobtide.session import materialize

#: Anchors whose directions the clusters are fitted on, and the most clusters.
SAMPLE = 20_000
CLUSTERS = 256
#: Anchors of one group and candidates of one block: together what a task holds.
GROUP_ROWS = 4_000
BLOCK_ROWS = 25_000
#: Candidates compared at a time on a walk.
_STRIDE = 1_024
#: Vector components become whole multiples of one part in so many.
STEPS = 256

_ANCHOR = "id long, label long, vector array<double>, least array<double>, most array<double>"


def _centres(vectors: np.ndarray, clusters: int, seed: int) -> np.ndarray:
    """Directions that part the vectors into clusters (spherical k-means)."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    rng = np.random.default_rng(seed)
    centres = unit[rng.choice(len(unit), min(clusters, len(unit)), replace=False)]
    for _ in range(8):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-300), centres)
    return centres


@dataclass
class Clusters:
    """Each cluster's direction and widest member angle; `need` is the least bound that is of use to a member.

    Cluster c's anchors lie in the groups `first[c]` to `first[c] + groups[c] - 1`.
    """

    centre: np.ndarray
    width: np.ndarray
    need: np.ndarray
    first: np.ndarray
    groups: np.ndarray


def _angles(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and angles to every centre."""
    length = np.linalg.norm(vectors, axis=1)
    cosine = (vectors @ centres.T) / np.maximum(length, 1e-300)[:, None]
    return length, np.arccos(np.clip(cosine, -1, 1))


def _bounds(vectors: np.ndarray, centres: np.ndarray, width: np.ndarray) -> np.ndarray:
    """For each vector and cluster, what its product with a member of length one can't exceed."""
    length, angle = _angles(vectors, centres)
    # Rounding moves angles near 0 by up to 1e-7, so the bound leaves room for that.
    return length[:, None] * np.cos(np.maximum(angle - width - 1e-6, 0)) + 1e-6 * length[:, None]


def _place_anchors(clusters: Clusters):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                _, angle = _angles(np.stack(rows["vector"].to_numpy()), clusters.centre)
                own = angle.argmin(axis=1)
                group = clusters.first[own] + rows["id"].to_numpy() * 7 % 1_000_003 % clusters.groups[own]
                yield rows.assign(cluster=own, part=group)

    return run


def _place_candidates(clusters: Clusters, blocks: int):
    """Each candidate once for every group that may need it, within its own block."""
    group = np.repeat(clusters.first, clusters.groups) + np.concatenate([np.arange(n) for n in clusters.groups])
    of = np.repeat(np.arange(len(clusters.first)), clusters.groups)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 2_000):
                some = rows.iloc[at : at + 2_000]
                bound = _bounds(np.stack(some["vector"].to_numpy()), clusters.centre, clusters.width)
                i, j = np.nonzero((bound >= clusters.need)[:, of])
                pairs = np.unique(np.stack([i, group[j]]), axis=1)
                block = some["id"].to_numpy() * 11 % 1_000_003 % blocks
                yield some.iloc[pairs[0]].assign(part=pairs[1] * blocks + block[pairs[0]], cluster=-1)

    return run


def _walk(clusters: Clusters, same: bool, k: int):
    """Let all anchors that lie in one task walk its candidates."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        got = [b for b in batches if len(b)]
        rows = pd.concat(got) if got else pd.DataFrame({"cluster": []})
        anchors, rows = rows[rows["cluster"] >= 0], rows[rows["cluster"] < 0]
        if not len(anchors) or not len(rows):
            return
        vectors, ids, labels = np.stack(rows["vector"].to_numpy()), rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        for cluster, members in anchors.groupby("cluster"):
            bound = _bounds(vectors, clusters.centre[[cluster]], clusters.width[[cluster]])[:, 0]
            order = np.argsort(-bound, kind="stable")
            own, own_ids, own_labels = np.stack(members["vector"].to_numpy()), members["id"].to_numpy(np.int64), members["label"].to_numpy(np.int64)
            least, most = np.stack(members["least"].to_numpy()), np.stack(members["most"].to_numpy())
            ranges, length = least.shape[1], np.linalg.norm(own, axis=1)
            best = Best(len(members) * ranges, k)
            best.least = least.ravel().copy()
            walking = np.arange(len(members))
            for at in range(0, len(order), _STRIDE):
                # A member stops once its bound lies below all it still has a use for.
                useful = best.least.reshape(-1, ranges)[walking].min(axis=1)
                walking = walking[length[walking] * bound[order[at]] + 1e-6 >= useful]
                if not len(walking):
                    break
                here = order[at : at + _STRIDE]
                score = own[walking] @ vectors[here].T
                fits = ((own_labels[walking][:, None] == labels[here]) == same) & (own_ids[walking][:, None] != ids[here])
                for r in range(ranges):
                    slot = walking * ranges + r
                    i, j = np.nonzero(fits & (score >= best.least[slot][:, None]) & (score <= most[walking, r][:, None]))
                    if len(i):
                        best.add(slot[i], score[i, j], ids[here[j]])
            yield pd.DataFrame(
                {"anchor_id": own_ids[best.owner // ranges], "range": best.owner % ranges, "id": best.id, "score": best.score.astype(np.int64)}
            )

    return run


def _search(anchors: DataFrame, candidates: DataFrame, count: int, centres: np.ndarray, same: bool, k: int) -> DataFrame:
    """(anchor_id, range, rank, id, score): for each anchor and range, the `k` best candidates whose score lies in the range.

    `anchors` has id, label, vector, and arrays `least` and `most` with each
    range's ends; `candidates` (`count` of them) has id, label and vector.
    """
    spark = anchors.sparkSession
    shape = spark.sparkContext.broadcast(centres)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                length, angle = _angles(np.stack(rows["vector"].to_numpy()), shape.value)
                least = np.stack(rows["least"].to_numpy()).min(axis=1)
                need = np.where(length > 0, least / np.maximum(length, 1e-300), -np.inf)
                yield pd.DataFrame({"cluster": angle.argmin(axis=1), "width": angle.min(axis=1), "need": need})

    measured = anchors.mapInPandas(measure, "cluster int, width double, need double").groupBy("cluster").agg(
        F.max("width").alias("width"), F.min("need").alias("need"), F.count(F.lit(1)).alias("rows")
    )
    used = measured.toPandas().sort_values("cluster")  # at most CLUSTERS rows
    if used.empty:
        return spark.createDataFrame([], "anchor_id long, range int, rank int, id long, score long")
    groups, first, fill = np.zeros(len(used), np.int64), np.zeros(len(used), np.int64), 0
    group = 0
    for i, rows in enumerate(used["rows"]):
        # Small clusters share a group; a large one fills several.
        if fill and fill + rows > GROUP_ROWS:
            group, fill = group + 1, 0
        groups[i], first[i] = -(-rows // GROUP_ROWS), group
        group, fill = (group, fill + rows) if groups[i] == 1 else (group + groups[i], 0)
    total = int(group + (fill > 0))
    blocks = -(-max(count, 1) // BLOCK_ROWS)
    # Anchors keep to their own cluster's direction among those in use.
    clusters = Clusters(centres[used["cluster"]], used["width"].to_numpy(), used["need"].to_numpy() - 1e-6, first, groups)

    placed_row = f"{_ANCHOR}, cluster int, part long"
    placed = anchors.mapInPandas(_place_anchors(clusters), placed_row)
    placed = placed.withColumn("part", F.explode(F.sequence(F.col("part") * blocks, F.col("part") * blocks + blocks - 1)))
    nothing = F.lit(None).cast("array<double>")
    others = candidates.select("id", "label", "vector", nothing.alias("least"), nothing.alias("most"))
    others = others.mapInPandas(_place_candidates(clusters, blocks), placed_row)
    met = placed.unionByName(others).repartitionById(total * blocks, F.col("part").cast("int"))
    found = met.mapInPandas(_walk(clusters, same, k), "anchor_id long, range int, id long, score long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("anchor_id", "range", "rank", "id", "score")


def _usable(df: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter("id is not null and label is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * STEPS).cast("double")))


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    key: str = "vec_id", label: str = "label", vector: str = "embedding", seed: int = 3,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor's positives.

    An anchor's positives are the other rows of its label with the highest
    inner products; a positive's negatives are the rows of other labels that
    score highest among those between `low` and `high` percent of it.  Equal
    scores go to the smaller id.  Vectors are taken in steps of 1/256, so
    that products are whole numbers (exact up to 2^53).

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part, nor do vectors of another length than most
    anchors'.  Of repeated anchors one counts; a repeated row is one candidate.
    """
    spark = rows.sparkSession
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = _usable(anchors, key, label, vector).dropDuplicates(["id"])
    usual = asked.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None or usual[0] == 0:
        return empty
    fits = F.size("vector") == usual[0]
    asked = materialize(asked.filter(fits), "anchors")
    # Of equal vectors with one label only the smallest ids can be among the best.
    copies = Window.partitionBy("vector", "label").orderBy("id")
    able = _usable(rows, key, label, vector).filter(fits).withColumn("copy", F.dense_rank().over(copies))
    able = materialize(able.filter(F.col("copy") <= max(positives, negatives) + 1).drop("copy").distinct(), "candidates")
    count = able.count()

    some = F.xxhash64(F.lit(seed), "id")
    sample = asked.orderBy(some).limit(SAMPLE).toPandas()
    centres = _centres(np.stack(sample["vector"].to_numpy()), min(CLUSTERS, max(1, int(asked.count() ** 0.5) // 2)), seed)

    endless = F.lit(float("inf"))
    everything = asked.withColumn("least", F.array(-endless)).withColumn("most", F.array(endless))
    # A first walk over some candidates of each label shows what scores are within reach.
    few = able.withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy(some))).filter(F.col("n") <= SAMPLE // 10).drop("n")
    few = materialize(few, "sample")
    scouted = _search(everything, few, few.count(), centres, True, positives)
    reach = materialize(scouted.filter(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), F.col("score").cast("double").alias("reach")), "reach")
    informed = asked.join(reach, "id", "left").select(
        "id", "label", "vector", F.array(F.coalesce("reach", -endless)).alias("least"), F.array(endless).alias("most")
    )
    best = materialize(_search(informed, able, count, centres, True, positives), "positives")

    ends = best.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("p"))
    # Whole numbers with 100 n between low p and high p.  A range that no number fits, or that isn't used, is empty.
    nowhere = F.struct(endless.alias("least"), (-endless).alias("most"))
    spans = [
        F.coalesce(
            F.when(F.size("p") > i, F.struct((-F.floor(F.get("p", F.lit(i))["score"] * -low / 100)).cast("double").alias("least"),
                                             F.floor(F.get("p", F.lit(i))["score"] * high / 100).cast("double").alias("most"))),
            nowhere,
        )
        for i in range(positives)
    ]
    wanted = asked.join(ends, "id").withColumn("span", F.array(*spans)).select(
        "id", "label", "vector", F.col("span.least").alias("least"), F.col("span.most").alias("most")
    )
    found = _search(wanted, able, count, centres, False, negatives)
    matched = found.join(best.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "range"])
    return matched.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
