"""A convolutional classifier for toxic text.

Words are looked up by hash in a small table of learned vectors; filters over
one, two and three neighbouring words respond to them, and the strongest
response of each filter anywhere in the text goes into a logistic output.
The model is trained in numpy on a bounded sample of labelled rows and then
applied to every whole text in the tasks.

A word's vectors and a filter's weights are multiplied once per model rather
than once per word, so a text costs one table row per word.

Thresholds differ by language.  The language is guessed from the text's own
words, with counts from the same sample; scores are shifted so that 0.5 is the
threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm import words as W
from jobtide.llm.memory import return_memory, small_batches
from jobtide.llm.samples import stratified
from jobtide.llm.tables import fresh

WIDTHS = (1, 2, 3)
FILTERS = 8
VECTOR = 8
#: Hash slots of the word table; a word must be in this many sampled texts to get a vector.
SLOTS = 1 << 20
LEAST_TEXTS = 8
#: Labelled rows of each class that the model is fitted on.
SAMPLE_PER_LABEL = 4_000
#: Bytes of text handled at a time; the filters' responses take about a hundred times as much.
TEXT_BLOCK = 1 << 17


@dataclass
class Toxicity:
    """A fitted model: `rows[slot]` is a word's row in `responses` if `known[slot]` is its hash; row 0 is any other word."""

    known: np.ndarray
    rows: np.ndarray
    responses: np.ndarray
    languages: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    shift: float
    thresholds: np.ndarray


def _word_rows(known: np.ndarray, rows: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row of every word, with three places of padding after each text, and where each text starts."""
    buffer, start, end, first = W.words(texts)
    h = buffer.hashes(start, end)
    slot = (h >> np.uint64(44)).astype(np.int64)
    found = np.where(known[slot] == h, rows[slot], 0)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    out = np.zeros(len(h) + 3 * len(texts), np.int32)
    out[np.arange(len(h)) + 3 * text] = found
    return out, first[:-1] + 3 * np.arange(len(texts))


def _respond(responses: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Every filter's response at every place but the last two."""
    got = responses[ids]
    out, at = np.empty((len(ids) - 2, len(WIDTHS) * FILTERS), np.float32), 0
    for i, width in enumerate(WIDTHS):
        total = got[: len(ids) - 2, at : at + FILTERS].copy()
        for j in range(1, width):
            total += got[j : len(ids) - 2 + j, at + j * FILTERS : at + (j + 1) * FILTERS]
        out[:, i * FILTERS : (i + 1) * FILTERS] = total
        at += width * FILTERS
    return out


def _logits(model: Toxicity, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Raw output and guessed language of each text."""
    z, lang = np.empty(len(texts), np.float64), np.empty(len(texts), np.int64)
    for at, block in W.blocks(texts, TEXT_BLOCK):
        ids, start = _word_rows(model.known, model.rows, block)
        got = _respond(model.responses, ids)
        # Filters at a text's last two places would reach into the next text.
        got[np.concatenate([start[1:] - 2, start[1:] - 1])] = -np.inf
        strongest = np.maximum.reduceat(got, start, axis=0)
        z[at : at + len(block)] = np.tanh(np.maximum(strongest + model.bias, 0)) @ model.output[:-1] + model.output[-1]
        lang[at : at + len(block)] = np.add.reduceat(model.languages[ids], start, axis=0).argmax(axis=1)
    return z + model.shift, lang


def score(model: Toxicity, texts: list[str | None]) -> np.ndarray:
    """0 to 1 for each text; 0.5 is the threshold of the text's language."""
    z, lang = _logits(model, texts)
    return 1 / (1 + np.exp(-np.clip(z - model.thresholds[lang], -30, 30)))


def _vocabulary(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]], int]:
    """The word table of the texts, each text's rows, and the number of rows."""
    seen = []
    for _, block in W.blocks(texts, TEXT_BLOCK):
        buffer, start, end, first = W.words(block)
        h = buffer.hashes(start, end)
        seen += [np.unique(h[a:b]) for a, b in zip(first[:-1], first[1:])]
    h, n = np.unique(np.concatenate(seen), return_counts=True)
    keep = np.flatnonzero(n >= min(LEAST_TEXTS, max(1, len(texts) // 50)))
    keep = keep[np.argsort(n[keep], kind="stable")]  # the more frequent word wins a slot
    slot = (h[keep] >> np.uint64(44)).astype(np.int64)
    known, rows = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
    known[slot], rows[slot] = h[keep], np.arange(1, len(keep) + 1)
    flat = []
    for _, block in W.blocks(texts, TEXT_BLOCK):
        ids, start = _word_rows(known, rows, block)
        flat += np.split(ids, start[1:])
    return known, rows, flat, len(keep) + 1


def fit(texts: list[str | None], toxic: np.ndarray, lang: list[str | None], prior: float, seed: int = 7, epochs: int = 8) -> Toxicity:
    """Train on texts with 0/1 labels; `prior` is the share of label 1 among all labelled rows.

    A fifth of the texts is kept aside to set the thresholds.  `lang` serves
    only to learn what the languages' words are; an unknown language is null.
    """
    rng = np.random.default_rng(seed)
    known, rows, ids, size = _vocabulary(texts)
    aside = rng.random(len(texts)) < 0.2
    train = np.flatnonzero(~aside)
    names = sorted({x for x in lang if x is not None}) or [None]

    present = np.zeros((size, 2))
    counts = np.full((size, len(names)), 0.1)
    for i in train:
        own = np.unique(ids[i])
        present[own, toxic[i]] += 1
        if lang[i] is not None:
            counts[own, names.index(lang[i])] += 1
    languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    languages[0] = 0

    # The first part of a word's vector starts at how much more often toxic texts have it.
    odds = np.log((present[:, 1] + 0.5) / (present[:, 0] + 0.5) * (present[0, 0] + 1) / (present[0, 1] + 1))
    p = {"E": rng.normal(0, 0.05, (size, VECTOR)), "b": np.zeros(len(WIDTHS) * FILTERS), "o": np.zeros(len(WIDTHS) * FILTERS + 1)}
    p["E"][:, 0] = np.clip(odds, -3, 3) / 3
    p["E"][0] = 0
    for w in WIDTHS:
        p[f"W{w}"] = rng.normal(0, 0.2, (w, VECTOR, FILTERS))
        p[f"W{w}"][0, 0, : FILTERS // 2] += 1
    p["b"] -= 0.3
    p["o"][:-1] = rng.normal(0, 0.1, len(WIDTHS) * FILTERS)
    p["o"][:-1].reshape(len(WIDTHS), FILTERS)[:, : FILTERS // 2] += 0.3
    p["o"][-1] = -1
    m, v, t = {k: np.zeros_like(x) for k, x in p.items()}, {k: np.zeros_like(x) for k, x in p.items()}, 0

    def responses() -> np.ndarray:
        return np.concatenate([p["E"] @ p[f"W{w}"][j] for w in WIDTHS for j in range(w)], axis=1).astype(np.float32)

    for _ in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), 128):
            batch = train[at : at + 128]
            own = [ids[i] for i in batch]
            flat = np.concatenate(own)
            start = np.cumsum([0] + [len(x) for x in own])
            all_ = _respond(responses(), flat)
            best = np.array([a + all_[a : b - 2].argmax(axis=0) for a, b in zip(start[:-1], start[1:])])
            raw = all_[best, np.arange(all_.shape[1])] + p["b"]
            pooled = np.tanh(np.maximum(raw, 0))
            guess = 1 / (1 + np.exp(-(pooled @ p["o"][:-1] + p["o"][-1])))
            off = (guess - toxic[batch]) / len(batch)
            g = {k: 1e-5 * x for k, x in p.items()}
            g["o"] = g["o"] + np.append(off @ pooled, off.sum())
            back = off[:, None] * p["o"][:-1] * (1 - pooled**2) * (raw > 0)
            g["b"] = g["b"] + back.sum(axis=0)
            for i, w in enumerate(WIDTHS):
                cols = slice(i * FILTERS, (i + 1) * FILTERS)
                for j in range(w):
                    word = flat[best[:, cols] + j]
                    g[f"W{w}"][j] += np.einsum("nfd,nf->df", p["E"][word], back[:, cols])
                    np.add.at(g["E"], word, back[:, cols, None] * p[f"W{w}"][j].T[None])
            g["E"][0] = 0
            t += 1
            for k in p:
                m[k] += 0.1 * (g[k] - m[k])
                v[k] += 0.01 * (g[k] ** 2 - v[k])
                p[k] -= 0.01 * m[k] / (1 - 0.9**t) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)

    share = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    shift = float(np.log(prior / (1 - prior)) - np.log(share / (1 - share)))
    model = Toxicity(known, rows, responses(), languages, p["b"], p["o"], shift, np.zeros(len(names)))
    held = np.flatnonzero(aside)
    if len(held):
        z, guessed = _logits(model, [texts[i] for i in held])
        weight = np.where(toxic[held] == 1, prior / share, (1 - prior) / (1 - share))
        overall = _threshold(z, toxic[held], weight, 0.0)
        for k in range(len(names)):
            own = guessed == k
            enough = min((toxic[held][own] == 1).sum(), (toxic[held][own] == 0).sum()) >= 20
            model.thresholds[k] = _threshold(z[own], toxic[held][own], weight[own], overall) if enough else overall
    return model


def _threshold(z: np.ndarray, toxic: np.ndarray, weight: np.ndarray, default: float) -> float:
    """The cut with the least weighted error; the middle of the gap, and the one nearest the default among equals."""
    if not len(z) or toxic.min() == toxic.max():
        return default
    order = np.argsort(z)
    z, signed = z[order], np.where(toxic == 1, weight, -weight)[order]
    error = np.concatenate([[0], np.cumsum(signed)])
    cuts = np.concatenate([[z[0] - 1], (z[1:] + z[:-1]) / 2, [z[-1] + 1]])
    good = np.flatnonzero(error <= error.min() + 1e-9)
    return float(cuts[good[np.abs(cuts[good] - default).argmin()]])


def learn(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Toxicity | None:
    """Fit on about `per_label` rows of each class; null if there are no labelled rows.

    `docs` has doc_id, text and lang, `labels` doc_id and toxic.  Null labels
    and labels other than 0 and 1 are left out.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r[0]: r[1] for r in marked.groupBy("toxic").count().collect()}
    # The sampled labels are at most a few thousand narrow rows.
    few = F.broadcast(stratified(marked, "toxic", "doc_id", per_label))
    rows = docs.select("doc_id", "text", "lang").join(few, "doc_id").toPandas().sort_values("doc_id", kind="stable")
    if rows.empty:
        return None
    texts, toxic = [*rows["text"]], rows["toxic"].to_numpy()
    lang = [*rows["lang"].astype(object).where(rows["lang"].notna(), None)]
    del rows
    return_memory()
    model = fit(texts, toxic, lang, counts.get(1, 0) / sum(counts.values()))
    del texts
    return_memory()
    return model


def score_texts(df: DataFrame, model: Toxicity | None, score_column: str = "toxicity") -> DataFrame:
    """`df` with one more column: how likely the whole text is toxic, 0 to 1, with 0.5 as the threshold.

    Null and empty texts are scored as texts without words.  Without a model
    every score is 0.  The column must be new.
    """
    if score_column.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has a column {score_column}")
    if model is None:
        return df.withColumn(score_column, F.lit(0.0))
    shared = df.sparkSession.sparkContext.broadcast(model)
    small_batches(df.sparkSession)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            found = pd.Series(score(own, [*texts]))
            return_memory()
            yield found

    (text,) = fresh(df, "text_to_score")
    return df.withColumn(text, F.col("text")).withColumn(score_column, scores(F.col(text))).drop(text)
