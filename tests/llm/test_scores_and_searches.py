"""Quality scores, ranked search and hard negatives against plain versions, on small rows that the tests make up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import negatives, quality, search


def _words(rnd, n):
    return " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 5))) for _ in range(n))


# ---------------------------------------------------------------- quality


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts: good ones are plain words; bad ones have stray symbols or repeat one word."""
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        text, good = _words(rnd, rnd.randint(5, 80)), i % 3 > 0
        if not good:
            text = text.replace(" ", "&&& ") if i % 2 else f"{text.split()[0]} " * rnd.randint(5, 50)
        rows.append((i, text, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_of_unseen_texts(spark, rated):
    model = quality.learn(rated, rated.filter("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "\n " * 50_000, None)], rated.schema)
    rows = {r.doc_id: r for r in quality.score_texts(rated.union(odd), model, "score").collect()}
    wrong = [i for i in range(300, 400) if (rows[i].score >= quality.THRESHOLD) != rows[i].quality]
    assert len(wrong) <= 3
    assert rows[900].score == rows[901].score == rows[902].score and 0 <= rows[900].score <= 1


def test_quality_score_is_a_dot_product(rated):
    sample = rated.limit(60).toPandas()
    model = quality.fit([*sample["text"]], sample["quality"].to_numpy(), 0.6)
    text = "abc 12 &&& &&& abc"
    slots, first = quality._grams([text.encode()])
    assert [*first] == [0, 9]  # five words and four pairs
    z = model.bias + quality._SCALE * sum(float(model.weights[s]) for s in slots) / 9 - model.cut + math.log(7 / 3)
    assert quality.score(model, [text])[0] == pytest.approx(1 / (1 + math.exp(-z)))
    assert quality.score(model, ["x", text, "&&&"])[1] == pytest.approx(quality.score(model, [text])[0])


def test_quality_without_labels_or_with_one_class(spark, rated):
    assert {r.score for r in quality.score_texts(rated, quality.learn(rated, rated.limit(0)), "score").collect()} == {0.0}
    only = quality.learn(rated, rated.filter("quality = 1"))
    assert quality.score_texts(rated, only, "score").filter("score between 0 and 1").count() == 400
    with pytest.raises(ValueError):
        quality.score_texts(rated, only, "Quality")


# ---------------------------------------------------------------- search


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    counts = {d: Counter(_terms(t)) for d, t in docs}
    n_docs, total = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if c[t])
            scores += [(-score, d)] if score > 0 else []
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with copies, hyphens, capitals, a null, an empty, a long one, and letters outside ASCII."""
    rnd = random.Random(9)
    texts = [_words(rnd, rnd.randint(1, 40)) for _ in range(150)]
    texts += [texts[0], texts[0], None, "", "...", "AB-ab_ab Éb éb İx", "ab " * 20_000, "x" * 10_000, "ab\x7fab\x00ab ab"]
    items = [(i, _words(rnd, 12)) for i in range(15)] + [(20, texts[0]), (21, None), (22, "?!"), (23, "Ab AB ab-AB É"), (24, "nowhere")]
    return [*enumerate(texts, -5)], items


@pytest.mark.parametrize("cells", [search.TABLE_CELLS, 300])
def test_search_ranks_like_a_plain_count(spark, corpus, cells):
    docs, items = corpus
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = search.search(rows, spark.createDataFrame(items, "item_id long, text string"), k=7, cells=cells)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 7)


def test_search_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "red green"), (1, "red green"), (None, "red"), (2, "blue"), (3, "sky"), (4, "sea")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red"), (None, "red")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search.search(docs, items).orderBy("rank").collect()] == [(5, 1, 1), (5, 2, 1)]
    assert search.search(docs, items.limit(0)).count() == search.search(docs.limit(0), items).count() == 0


# ---------------------------------------------------------------- hard negatives


def _mined(rows, anchors):
    out = []
    usable = [(i, l, np.floor(256 * np.array(v, float)).astype(int)) for i, l, v in rows if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for a, label, v in usable:
        if a not in anchors:
            continue
        scored = sorted((-int(v @ w), i, m) for i, m, w in usable if i != a)
        for p, i, _ in [x for x in scored if x[2] == label][:5]:
            near = [(j, -n) for n, j, m in scored if m != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, i, r + 1, j, -p, n) for r, (j, n) in enumerate(near[:3])]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few directions, with copies, a zero, nulls and unusable components."""
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (middle[i % 6] + rng.normal(0, 0.6, 8)).tolist()) for i in range(500)]
    rows += [(500 + i, i % 2, rows[0][2]) for i in range(40)] + [(540 + i, i % 3, [0.0] * 8) for i in range(12)]
    return rows + [(560, None, rows[1][2]), (561, 1, None), (562, 1, [None] * 8), (563, 1, [math.nan] * 8), (564, 1, [math.inf] * 8)]


@pytest.mark.parametrize("group,block", [(4_000, 25_000), (7, 60)])
def test_hard_negatives_match_all_pairs(spark, vectors, monkeypatch, group, block):
    monkeypatch.setattr(negatives, "GROUP_ROWS", group)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "_STRIDE", 50)
    rows = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<double>").repartition(3)
    found = negatives.hard_negatives(rows.filter(F.col("vec_id") % 9 == 0), rows.union(rows.limit(30)))
    want = _mined(vectors, {i for i, *_ in vectors if i % 9 == 0})
    assert len(want) > 500
    assert sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == want


def test_hard_negatives_of_few_rows(spark, vectors):
    rows = spark.createDataFrame(vectors[:3], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(rows.limit(0), rows).count() == 0
    assert negatives.hard_negatives(rows.limit(1), rows.limit(1)).count() == 0
