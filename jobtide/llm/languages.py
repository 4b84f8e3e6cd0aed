"""Word-level language identification with a linear-chain conditional random field.

Every word of a text gets a distribution over languages from its own letters
(whole word, prefixes, suffixes and three-letter stretches, looked up by hash
in a table of learned weights) and from its neighbours, through learned
transitions between languages.  Forward-backward runs over whole texts, so a
text that switches between languages is labelled word by word; a text's own
language is the one that holds most of its words.

The field is trained in numpy by gradient steps on the conditional likelihood,
over a bounded sample of labelled texts joined into sequences that switch
language.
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

#: Entries of the weight table.
FEATURES = 1 << 18
#: Sampled texts of each language, and the longest stretch of words of one language in training.
SAMPLE_PER_LANGUAGE = 500
STRETCH = 40
UNKNOWN = "und"

_AFFIXES = 5


@dataclass
class LanguageField:
    """Languages, weights for each feature and language, and log weights for each transition."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word its whole-word, prefix and suffix features (five columns); its three-letter
    features as one flat array with each word's start there; and each text's first word."""
    buffer, start, end, first = W.words(texts)
    kinds = [
        buffer.hashes(start, end),
        buffer.hashes(start, np.minimum(start + 2, end)) + np.uint64(1),
        buffer.hashes(start, np.minimum(start + 4, end)) + np.uint64(2),
        buffer.hashes(np.maximum(end - 2, start), end) + np.uint64(3),
        buffer.hashes(np.maximum(end - 4, start), end) + np.uint64(4),
    ]
    whole = np.stack([(W.mixed(k) >> np.uint64(46)).astype(np.int32) for k in kinds], axis=1)
    # Stretches of three bytes, with the byte before and after the word as its borders.
    b = buffer.bytes.astype(np.uint32)
    tri = ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1]) * np.uint32(0x85EBCA6B) + b[2:]) * np.uint32(0xC2B2AE35)
    inside = np.zeros(len(b) + 1, np.int8)
    inside[start - 1] = 1
    inside[end - 1] -= 1
    tri = (tri >> np.uint32(14)).astype(np.int32)[np.cumsum(inside[: len(tri)]) > 0]
    at = np.concatenate([[0], np.cumsum(end - start)])[:-1]
    return whole, tri, at, first


def _emissions(weights: np.ndarray, whole: np.ndarray, tri: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log weight of each language for each word."""
    if not len(whole):
        return np.zeros((0, weights.shape[1]), np.float32)
    return weights[whole].sum(axis=1) + np.add.reduceat(weights[tri], at, axis=0)


def _messages(emissions: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Emission weights, and what each word learns from the words up to it and from those after it, each in proportion.

    `first` holds each sequence's first word and the end.  Sequences are
    ordered by length, so step t works on just those that have a word t.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin = first[:-1][order]
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    e = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + 1e-30
    move = np.exp(transitions - transitions.max()).astype(e.dtype)
    forward, back = np.empty_like(e), np.ones_like(e)
    state = None
    for t, m in enumerate(alive):
        at = begin[:m] + t
        state = e[at] if t == 0 else (state[:m] @ move) * e[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((0, e.shape[1]), e.dtype)
    for t in range(len(alive) - 1, 0, -1):
        m = alive[t]
        if m > len(state):  # sequences that end here
            state = np.concatenate([state, np.ones((m - len(state), e.shape[1]), e.dtype)])
        state = (state * e[begin[:m] + t]) @ move.T
        state /= state.sum(axis=1, keepdims=True)
        back[begin[:m] + t - 1] = state
    return e, forward, back


def marginals(emissions: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, by forward-backward over all sequences at once."""
    _, forward, back = _messages(emissions, first, transitions)
    both = forward * back
    return both / both.sum(axis=1, keepdims=True)


def pair_marginals(emissions: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that follow another in their sequence, and each one's joint probabilities with the word before it."""
    e, forward, back = _messages(emissions, first, transitions)
    inner = np.ones(len(e), bool)
    inner[first[:-1][first[:-1] < len(e)]] = False
    after = np.flatnonzero(inner)
    pair = forward[after - 1][:, :, None] * np.exp(transitions - transitions.max())[None] * (e[after] * back[after])[:, None, :]
    return after, pair / pair.sum(axis=(1, 2), keepdims=True)


def fit(texts: list[str], lang: list[str], seed: int = 5, epochs: int = 3) -> LanguageField:
    """Train on whole texts of one known language each.

    Stretches of up to `STRETCH` words, taken anywhere in the texts, are joined
    three at a time into sequences; every third sequence keeps one language.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(lang))
    k = len(names)
    pieces: list[list[bytes]] = [[] for _ in names]
    for text, own in zip(texts, lang):
        word = text.lower().split()
        for a in rng.permutation(range(0, len(word), STRETCH))[:6]:
            pieces[names.index(own)].append(" ".join(word[a : a + int(rng.integers(3, STRETCH + 1))]).encode("utf-8", "replace"))
    field = LanguageField(names, np.zeros((FEATURES, k), np.float32), np.log(np.full((k, k), 0.02) + np.eye(k) * 0.9))
    if not sum(map(len, pieces)):
        return field
    stocked = [i for i in range(k) if pieces[i]]
    squares, moved = np.full((FEATURES, k), 1e-3, np.float32), np.full((k, k), 1e-3)
    for _ in range(epochs * max(1, sum(map(len, pieces)) // 768)):
        parts, truth, joined = [], [], []
        for i in range(256):
            chosen = rng.choice(stocked, 3) if i % 3 else np.repeat(rng.choice(stocked), 3)
            parts += [pieces[c][rng.integers(len(pieces[c]))] for c in chosen]
            truth += [*chosen]
        whole, tri, at, first = _features(parts)
        label = np.repeat(truth, np.diff(first))
        joined = first[::3]
        emissions = _emissions(field.weights, whole, tri, at)
        p = marginals(emissions, joined, field.transitions)
        after, pair = pair_marginals(emissions, joined, field.transitions)
        n = len(label)
        off = p.copy()
        off[np.arange(n), label] -= 1
        word_of = np.repeat(np.arange(n), np.diff(np.append(at, len(tri))))
        for c in range(k):
            g = np.bincount(whole.ravel(), np.repeat(off[:, c], _AFFIXES), FEATURES) + np.bincount(tri, off[word_of, c], FEATURES)
            squares[:, c] += (g := g / 256) ** 2
            field.weights[:, c] -= 0.1 * g / np.sqrt(squares[:, c])
        # Transitions: expected minus seen.
        g = pair.sum(axis=0)
        np.subtract.at(g, (label[after - 1], label[after]), 1)
        g /= 256
        moved += g**2
        field.transitions -= 0.1 * g / np.sqrt(moved)
    return field


def label_words(field: LanguageField, text: str) -> list[tuple[str, str, float]]:
    """(word, language, probability) for each word of one text: the finest result, for code-switched text."""
    data = [text.lower().encode("utf-8", "replace")]
    buffer, start, end, _ = W.words(data)
    whole, tri, at, first = _features(data)
    p = marginals(_emissions(field.weights, whole, tri, at), first, field.transitions) if len(whole) else np.zeros((0, 1))
    raw = buffer.bytes.tobytes()
    return [
        (raw[a:b].decode("utf-8", "replace"), field.languages[row.argmax()], float(row.max()))
        for a, b, row in zip(start, end, p)
    ]


def predict(field: LanguageField, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Each text's language and the share of its words that the field gives to it."""
    emissions, firsts, n = [], [np.zeros(1, np.int64)], 0
    for _, block in W.blocks(texts):
        whole, tri, at, first = _features(block)
        emissions.append(_emissions(field.weights, whole, tri, at))
        firsts.append(first[1:] + n)
        n += len(whole)
    first = np.concatenate(firsts)
    share = np.zeros((len(texts), len(field.languages)))
    if n:
        p = marginals(np.concatenate(emissions), first, field.transitions)
        total = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, axis=0, dtype=np.float64)])
        share = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
    lettered = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
    names = np.array(field.languages, object)[share.argmax(axis=1)]
    return [*np.where(lettered, names, UNKNOWN)], np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageField | None:
    """Fit on about `per_language` texts of each language in `lang`; null if no row has both text and language."""
    known = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = stratified(known, "lang", "doc_id", per_language).toPandas().sort_values("doc_id", kind="stable")
    return None if rows.empty else fit([*rows["text"]], [*rows["lang"]])


def identify(df: DataFrame, field: LanguageField | None, name: str = "lang_pred", score: str = "score") -> DataFrame:
    """`df` with each whole text's language and that language's share of the text's words (0 to 1).

    A null text, one without letters, and every text if there is no model get
    `und` and 0.  Both columns must be new.
    """
    if {name.lower(), score.lower()} & {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has a column {name} or {score}")
    shared = df.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            found, share = predict(own, [*texts]) if own else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            yield pd.DataFrame({"lang": found, "share": share})

    (guess,) = fresh(df, "guess")
    guessed = df.withColumn(guess, F.pandas_udf(run, "lang string, share double")(F.col("text")))
    return guessed.select(*[F.col(f"`{c}`") for c in df.columns], F.col(guess)["lang"].alias(name), F.col(guess)["share"].alias(score))
