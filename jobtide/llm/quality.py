"""A text quality classifier: logistic regression over hashed word n-grams.

A word here is a run of letters, of digits or of other visible characters, so
markup and stray symbols are words too.  Single words and pairs of neighbouring
words are hashed to slots of one weight table; a word that follows itself is
the same pair whatever the word, so that texts which repeat themselves look
alike.  A text's score is a sparse dot product: its n-grams' mean weight.

The weights are learned with follow-the-regularised-leader updates, which keep
a step size for every slot and leave slots without evidence at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm import words as W
from jobtide.llm.samples import stratified
from jobtide.llm.tables import fresh

#: Weight slots, as a power of two.
SLOT_BITS = 20
#: Labelled rows of each class that the model is fitted on.
SAMPLE_PER_LABEL = 4_000
#: The score at which a text counts as good.
THRESHOLD = 0.7
#: Factor on a text's n-gram shares, which are small numbers.
_SCALE = 20.0

_KIND = np.full(256, 3, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[ord("a") : ord("z") + 1] = _KIND[128:] = 1
_KIND[ord("0") : ord("9") + 1] = 2


@dataclass
class Quality:
    """A fitted model: one weight per slot, the bias, and the raw output at which the score is the threshold."""

    weights: np.ndarray
    bias: float
    cut: float


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all n-grams, text by text, and where each text's begin (one more at the end)."""
    buffer = W.Buffer(b"\n" + b"\n".join(texts) + b"\n")
    kind = _KIND[buffer.bytes]
    edges = np.append(np.flatnonzero(kind[1:] != kind[:-1]) + 1, len(kind))
    start, end = edges[:-1], edges[1:]
    seen = kind[start] > 0
    start, end = start[seen], end[seen]
    one = buffer.hashes(start, end)
    first = np.searchsorted(start, np.cumsum([1] + [len(t) + 1 for t in texts]))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    pair = text[1:] == text[:-1]
    two = W.mixed(one[:-1] * np.uint64(3) + one[1:])
    two[one[1:] == one[:-1]] = W.mixed(np.ones(1, np.uint64))[0]
    slots = np.concatenate([one, two[pair]]) >> np.uint64(64 - SLOT_BITS)
    owner = np.concatenate([text, text[1:][pair]])
    order = np.argsort(owner, kind="stable")
    return slots[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _outputs(model: Quality, texts: list[str | None]) -> np.ndarray:
    """The raw output of each text; that of a text without words is the bias."""
    out = np.full(len(texts), model.bias)
    for at, block in W.blocks(texts):
        slots, first = _grams(block)
        total = np.concatenate([[0], np.cumsum(model.weights[slots], dtype=np.float64)])
        count = np.diff(first)
        out[at : at + len(block)] += _SCALE * np.diff(total[first]) / np.maximum(count, 1)
    return out


def score(model: Quality, texts: list[str | None]) -> np.ndarray:
    """0 to 1 for each text, higher where label 1 is likelier."""
    z = _outputs(model, texts) - model.cut + np.log(THRESHOLD / (1 - THRESHOLD))
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _best_cut(z: np.ndarray, good: np.ndarray, weight: np.ndarray) -> float:
    """The raw output that parts the classes with the least weighted error, in the middle of the widest such gap."""
    order = np.argsort(z, kind="stable")
    z = z[order]
    wrong = np.append(0, np.cumsum(np.where(good == 1, weight, -weight)[order]))[1:-1]
    gap = np.diff(z)
    if not (gap > 0).any():
        return 0.0
    least = wrong[gap > 0].min()
    at = np.flatnonzero((gap > 0) & (wrong <= least + 1e-9))
    at = at[gap[at].argmax()]
    return float((z[at] + z[at + 1]) / 2)


def fit(texts: list[str | None], good: np.ndarray, prior: float, seed: int = 5, epochs: int = 4, rate: float = 0.5, l1: float = 0.002, l2: float = 0.01) -> Quality:
    """Learn from texts with 0/1 labels; `prior` is the share of label 1 among all labelled rows.

    A fifth of the texts is kept aside to place the threshold.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for _, block in W.blocks(texts):
        slots, first = _grams(block)
        for a, b in zip(first[:-1], first[1:]):
            own, count = np.unique(slots[a:b], return_counts=True)
            rows.append((own, _SCALE * count / max(b - a, 1)))
    aside = rng.random(len(texts)) < 0.2 if len(texts) >= 20 else np.zeros(len(texts), bool)
    train = np.flatnonzero(~aside)
    # The last place is the bias.
    lead, squares = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lead[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        rng.shuffle(train)
        for i in train:
            at, x = np.append(rows[i][0], 1 << SLOT_BITS), np.append(rows[i][1], 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - good[i]) * x
            grown = squares[at] + slope**2
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown

    w = weights(slice(None))
    model = Quality(w[:-1].astype(np.float32), float(w[-1]), 0.0)
    held = np.flatnonzero(aside) if aside.any() else train
    share = min(max(good[held].mean(), 1e-3), 1 - 1e-3)
    if 0 < good[held].sum() < len(held):
        weight = np.where(good[held] == 1, prior / share, (1 - prior) / (1 - share))
        model.cut = _best_cut(_outputs(model, [texts[i] for i in held]), good[held], weight)
    return model


def learn(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Quality | None:
    """Fit on about `per_label` rows of each class; null if there are no labelled rows.

    `docs` has doc_id and text, `labels` doc_id and quality.  Null labels and
    labels other than 0 and 1 are left out.
    """
    marked = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("good"))
    counts = {r[0]: r[1] for r in marked.groupBy("good").count().collect()}
    # The sampled labels are at most a few thousand narrow rows.
    few = F.broadcast(stratified(marked, "good", "doc_id", per_label))
    rows = docs.select("doc_id", "text").join(few, "doc_id").toPandas().sort_values("doc_id", kind="stable")
    if rows.empty:
        return None
    return fit([*rows["text"]], rows["good"].to_numpy(), counts.get(1, 0) / sum(counts.values()))


def score_texts(df: DataFrame, model: Quality | None, score_column: str = "quality") -> DataFrame:
    """`df` with one more column: how likely the whole text is good, 0 to 1, with 0.7 as the threshold.

    Null and empty texts are scored as texts without words.  Without a model
    every score is 0.  The column must be new.
    """
    if score_column.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has a column {score_column}")
    if model is None:
        return df.withColumn(score_column, F.lit(0.0))
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series(score(own, [*texts]))

    (text,) = fresh(df, "text_to_score")
    return df.withColumn(text, F.col("text")).withColumn(score_column, scores(F.col(text))).drop(text)
