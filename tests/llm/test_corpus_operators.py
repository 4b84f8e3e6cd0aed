"""Each corpus operator against a plain version of itself, on small rows that the tests make up."""

import os
import random
import re
import tracemalloc
from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from jobtide.llm import languages, mixing, nearest, packing, pseudonyms, repeats, sharding, simhash, sketches, toxicity
from jobtide.llm.words import Buffer

DOC = "doc_id long, text string, source string"


def _texts(n, seed=0):
    """Made-up texts: some shared passages, copies, an empty, a null and a long one."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 7)))
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(rnd.randint(1, 60))) + (passage[rnd.randrange(60):] if i % 4 == 0 else "") for i in range(n)]
    return texts + [texts[0], texts[0], None, "", " \n", "word " * 5000, "a" * 700]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts(60)
    return spark.createDataFrame([(3 * i - 5, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)], DOC).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def test_repeated_passages_match_a_set_of_seen_stretches(docs, empty):
    seen, want = set(), {}
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        want[row.doc_id] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 1000
    assert repeats.remove_repeats(empty).count() == 0


def test_contexts_that_share_half_their_hash_are_not_repeats(spark):
    gram, one, two = b"xoqaqjbgnyeajbzmjiqcnolsaapbgaba", 45_459, 130_006
    texts = [gram + b"%068d" % i for i in (one, two)]
    hashes = [int(Buffer(t).hashes(np.array([0]), np.array([100]))[0]) for t in texts]
    assert hashes[0] >> 32 == hashes[1] >> 32 and hashes[0] != hashes[1]
    rows = spark.createDataFrame([(i, t.decode()) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(rows).orderBy("doc_id").collect()] == [0, 0, 100]


def test_simhash_groups_match_all_pairs(docs, empty):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: plain(r.text) for r in docs.collect()}
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 4) for d in prints}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (prints[d], group[d]) for d in prints}
    unnamed = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.keep_first(docs.union(unnamed)).count() == len({*group.values()}) + 2
    assert simhash.near_duplicates(empty).count() == 0


def test_golay_keys_meet_for_every_close_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 300, dtype=np.int64).view(np.uint64)
    for bits in range(5):
        other = base.copy()
        for i in range(len(other)):
            for b in rng.choice(64, bits, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(b)
        for one, two in zip(base, other):
            assert np.intersect1d(simhash.keys(np.array([one]))[1], simhash.keys(np.array([two]))[1]).size


def test_pseudonyms_keep_format_validity_and_links(spark, empty):
    # Made-up personal data.
    text = "call +1 (499) 555-6503, a.b1@mail.example.com, 4111 1111 1111 1111, 10.0.0.7. 1984-02-29 123-45-6789"
    rows = spark.createDataFrame([(1, text), (2, "again 4111111111111111 not 4111111111111112 10.0.0.7"), (3, None), (4, "")], "found long, text string")
    a, b, c, d = [r.text for r in pseudonyms.pseudonymise(rows, "k", count="n").orderBy("found").collect()]
    assert (c, d) == (None, "") and len(a.split()) == len(text.split())
    assert not any(x in a for x in ("499", "a.b1@", "4111 1111", "10.0.0.7", "1984-02-29", "123-45"))
    card = b.split()[1]
    digits = [int(x) for x in card][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0
    assert card[:4] + " " + card[4:8] in a and b.split()[3] == "4111111111111112" and b.split()[4] in a
    assert pseudonyms.pseudonymise(empty, "k").columns == empty.columns


def test_pseudonyms_of_every_phone_and_slash_date_form(spark):
    # Made-up phone numbers and dates.
    phones = ["+1 (017) 555-7713", "+1 212 555 0147", "+12125550147", "(212) 555-0147", "212-555-0147", "(999)1990000"]
    kept = ["call 212 now", "2125550147", "31/13/1999", "31/02/1999"]
    rows = spark.createDataFrame([*enumerate(phones + ["31/12/1999", "12/31/1999"] + kept)], "i long, text string")
    got = [r.text for r in pseudonyms.pseudonymise(rows, "k").orderBy("i").collect()]
    for old, new in zip(phones, got):
        assert new != old and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", old)
        assert old[0] != "+" or new[:2] == "+1"
    number = [re.sub("[^0-9]", "", x)[-10:] for x in got[:6]]
    assert number[0][0] in "01" and len({*number[1:5]}) == 1 and number[1][0] not in "01" and number[1][3] not in "01"
    assert got[6] != "31/12/1999" and got[7] != "12/31/1999" and got[8:] == kept

    days = spark.sql("SELECT date_format(d, 'dd/MM/yyyy') AS text FROM (SELECT explode(sequence(date'1985-01-01', date'2012-12-31')) AS d) WHERE day(d) > 12")
    moved = {r.text for r in pseudonyms.pseudonymise(days, "k").collect()}
    assert moved == {r.text for r in days.collect()} and len(moved) == 105 * 59


def test_equal_dates_get_equal_pseudonyms_in_every_layout(spark):
    # Made-up dates; the first and last are the same day in three and four layouts.
    texts = ["1999-12-31", "31.12.1999", "31/12/1999", "12/31/1999", "2004-03-05", "05.03.2004", "03/05/2004"]
    rows = spark.createDataFrame([*enumerate(texts)], "i long, text string")
    got = [r.text for r in pseudonyms.pseudonymise(rows, "k").orderBy("i").collect()]
    layouts = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    days = [datetime.strptime(t, f) for t, f in zip(got, layouts)]
    assert len({*days[:4]}) == len({*days[4:]}) == 1 and days[0] != datetime(1999, 12, 31) and days[4] != datetime(2004, 3, 5)
    early = spark.sql("SELECT date_format(d, 'yyyy-MM-dd') AS text FROM (SELECT explode(sequence(date'1985-01-01', date'2012-12-31')) AS d) WHERE day(d) <= 12")
    assert {r.text for r in pseudonyms.pseudonymise(early, "k").collect()} == {r.text for r in early.collect()}


def test_pseudonyms_find_their_column_and_hide_their_key(spark):
    # Made-up address.
    rows = spark.createDataFrame([("at 10.0.0.7", 1)], "Text string, n int")
    changed = pseudonyms.pseudonymise(rows, "hidden-key", text="text", count="replaced")
    assert changed.columns == ["Text", "n", "replaced"]
    assert changed.first().Text != "at 10.0.0.7" and changed.first().replaced == 1
    plan = changed._jdf.queryExecution().toString() + changed._jdf.queryExecution().debug().codegenToSeq().toString()
    assert "hidden" not in plan
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(rows, "k", count="N")
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(rows, "k", text="body")


def test_feistel_is_a_permutation(spark):
    days = spark.range(21 * 487).selectExpr(pseudonyms.permuted("id", "21L", "487L", "'k'", "date") + " AS v")
    assert tuple(days.agg(F.countDistinct("v"), F.min("v"), F.max("v")).first()) == (21 * 487, 0, 21 * 487 - 1)


def test_packing_keeps_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack(packing.tokenise(docs, definition, length=256), length=256).collect()
    for doc in docs.collect():
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc.doc_id)
        want = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert b"".join(x for _, x in own) == np.array(want, "<u4").tobytes()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(packing.tokenise(empty, definition)).count() == 0
    # Letters that gain a mark when composed or lower-cased, before punctuation.
    odd = ["ALİ. ALİ", "क़! क़", "Éa, é", "ǅ; ﬁ."]
    for text, ids in zip(odd, packing.WordTokenizer(definition).encode(odd, 2)):
        assert [*ids] == tokenizer.encode(text, add_special_tokens=False).ids + [2]
    # Capitals and punctuation behind a word don't make it another word to work out.
    forms = ["Été été, ÉTÉ été### Straße straße; don't 3× <|endoftext|> x<|endoftext|>."]
    words = packing.WordTokenizer(definition)
    assert [*words.encode(forms, 2)[0]] == tokenizer.encode(forms[0], add_special_tokens=False).ids + [2]
    assert len(words._known) == len({"été", "straße", ",", "###", ";", "don't", "3×", "<|endoftext|>", "x<|endoftext|>."})


def test_packs_are_full_and_mixed(spark):
    rng = np.random.default_rng(6)
    lengths = np.minimum(rng.lognormal(5, 1.2, 5000).astype(int) + 1, 4096)
    rows = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
    placed = packing.pack(rows).toPandas()
    sequences = placed["sequence_id"].nunique()
    assert placed["sequence_id"].max() == sequences - 1
    assert sequences <= -(-lengths.sum() // 4096) * 1.05
    # The longest documents don't all come first or last.
    at = placed.loc[placed["length"] > 2000, "sequence_id"] / sequences
    assert np.histogram(at, 4, (0, 1))[0].min() > len(at) / 8


def test_sketches_follow_edits_and_merge(docs, empty):
    rows = sorted(docs.collect(), reverse=True)
    got = {r.doc_id: r for r in sketches.compare_with_edits(docs, rows_per_task=7).collect()}
    for row, after in zip(rows, rows[1:] + rows[:1]):
        text, n = row.text or "", len(row.text or "")
        edited = text[: n - n // 2] + (after.text or "")[: n // 2]
        assert got[row.doc_id].fingerprint == sketches.written(sketches.sketch(text))
        assert got[row.doc_id].edited_fingerprint == sketches.written(sketches.sketch(edited))
    a, b = "first half of it " * 200, "then another text altogether " * 100
    joined = np.unique(np.concatenate([sketches.sketch(a), sketches.sketch(b)]))
    assert np.array_equal(sketches.merge(sketches.sketch(a), sketches.sketch(b)), joined[: max(sketches.FLOOR, np.searchsorted(joined, 2**32 // sketches.SCALE))])
    assert sketches.compare_with_edits(empty).count() == 0


def test_shards_are_balanced_and_keep_groups(docs, empty):
    size, group = F.coalesce(F.octet_length("text"), F.lit(0)) + 16, F.xxhash64(F.coalesce("text", F.lit("")))
    rows = sharding.shard_rows(docs, 4, size, group).collect()
    assert len(rows) == docs.count()
    together = {}
    for r in rows:
        together.setdefault(r.text or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in together.values())
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    parts = np.zeros((500, 4), np.int64)
    parts[:, 0] = np.random.default_rng(2).integers(1, 10_000, 500)
    places, total = sharding.difference(parts)
    assert total.max() - total.min() <= 5
    assert np.array_equal(np.bincount(places[:, 0], parts[:, 0], 4), total)
    assert sharding.shard_rows(empty, 4, size, group).count() == 0


def test_mix_reads_every_row_and_meets_its_limit(docs, empty):
    clash = docs.withColumn("mix_pass", F.lit("mine"))
    rows = mixing.mix_sources(clash, repeats=2.0).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert max(r._mix_pass for r in rows) <= 2 and all(r.mix_pass == "mine" for r in rows)
    assert all(0 <= r.mix_at < 1 for r in rows)
    assert mixing.mix_sources(empty, repeats=2.0).count() == 0
    totals = docs.groupBy("source").agg(F.sum(mixing.word_count()).alias("tokens"))
    n = totals.agg(F.sum("tokens")).first()[0]
    share = np.array([r.tokens for r in totals.collect()]) / n
    flat = np.log(len(share))
    wanted = (flat - (share * np.log(share)).sum()) / 2
    a = mixing.exponent_for(totals, n, entropy=wanted) if wanted < flat else 0
    w = share**a / (share**a).sum()
    assert abs(-(w * np.log(w)).sum() - min(wanted, flat)) < 1e-3


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = [[float(x) for x in centres[i % 20] + 0.3 * rng.normal(size=16)] for i in range(800)]
    vectors[5:9] = [vectors[4]] * 4
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    df = spark.createDataFrame([*enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = nearest.nearest(df.filter("vec_id % 20 = 4"), df).collect()
    hits = 0
    for q in range(4, 800, 20):
        cosine = (unit @ unit[q]).round(12)
        cosine[q] = -9
        best = np.lexsort((np.arange(800), -cosine))[:5]
        got = [r.vec_id for r in sorted(r for r in rows if r.query_id == q)]
        hits += len({*best.tolist()} & {*got})
        assert len(got) == 5
    assert hits / 200 >= 0.9
    assert [r.vec_id for r in sorted(r for r in rows if r.query_id == 4)][:4] == [5, 6, 7, 8]
    few = df.filter("vec_id in (4, 100, 300)")
    assert nearest.nearest(few, few).count() == 6
    assert nearest.nearest(df.limit(0), df).count() == 0


def test_nearest_among_repeated_rows_and_malformed_queries(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=8).tolist()] * 6 + rng.normal(size=(30, 8)).tolist()
    df = spark.createDataFrame([(0, [1.0])] + [*enumerate(vectors, 1)] * 5, "vec_id long, embedding array<double>")
    found = nearest.nearest(df.filter("vec_id < 3"), df).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(1, i) for i in (2, 3, 4, 5, 6)] + [(2, i) for i in (1, 3, 4, 5, 6)]


def test_queries_visit_all_slices_of_a_frequent_bucket():
    rng = np.random.default_rng(4)
    hasher = nearest.Hasher(8, 1)
    rows = pd.DataFrame({"id": np.arange(300), "vector": [*(1 + 0.01 * rng.normal(size=(300, 8)))]})
    own = np.concatenate([p["own_bucket"] for p in nearest._place_vectors(hasher, {}, 1)(iter([rows]))])
    slices = {int(b): 9 for b, n in zip(*np.unique(own, return_counts=True)) if n > 100}
    assert slices
    placed = pd.concat(nearest._place_vectors(hasher, slices, 1_000)(iter([rows])))
    asked = pd.concat(nearest._place_queries(hasher, slices, 1_000, 700)(iter([rows[:1]])))
    visited = {(part, b) for part, buckets in zip(asked["part"], asked["buckets"]) for b in buckets}
    assert {(part, b) for part, b in zip(placed["part"], placed["own_bucket"]) if b in slices} <= visited


def test_a_text_scores_the_same_alone_and_before_a_toxic_one():
    # Made-up texts; "vile" stands for a toxic word.
    rnd = random.Random(5)
    plain = [" ".join(rnd.choices(["sun", "tree", "road", "lamp", "cup"], k=12)) for _ in range(400)]
    toxic = np.arange(400) % 2
    model = toxicity.fit([f"vile vile {t}" if bad else t for t, bad in zip(plain, toxic)], toxic, [None] * 400, 0.5)
    alone = [toxicity.score(model, [t])[0] for t in ("sun tree road", "", "vile cup")]
    assert alone[0] < 0.5 < alone[2]
    assert np.allclose(toxicity.score(model, ["sun tree road", "vile cup", "", "vile cup"]), [alone[0], alone[2], alone[1], alone[2]])


def test_scoring_many_texts_takes_little_memory():
    # Made-up texts; "vile" stands for a toxic word.
    toxic = np.arange(40) % 2
    model = toxicity.fit(["vile cup" if bad else "sun tree" for bad in toxic], toxic, [None] * 40, 0.5)
    texts = ["sun tree road cup " * 100] * 2000
    tracemalloc.start()
    toxicity.score(model, texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40e6


def test_texts_reach_workers_a_few_megabytes_at_a_time(spark):
    toxicity.score_texts(spark.createDataFrame([(1, "a")], "doc_id long, text string"), toxicity.fit(["a", "b"], np.array([0, 1]), [None] * 2, 0.5))
    long = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = long.mapInPandas(lambda batches: (b["text"].str.len().to_frame("n").agg(["sum"]) for b in batches), "n long")
    assert sizes.agg(F.sum("n"), F.max("n") < 8_000_000).first()[:] == (30_000_000, True)


def test_forward_backward_matches_all_labellings():
    rng = np.random.default_rng(2)
    emissions, transitions = rng.normal(0, 2, (10, 3)), rng.normal(0, 2, (3, 3))
    first = np.array([0, 5, 5, 6, 10])
    single, joint = np.zeros((10, 3)), np.zeros((10, 3, 3))
    for a, b in zip(first[:-1], first[1:]):
        for labels in product(range(3), repeat=b - a):
            weight = np.exp(sum(emissions[a + i, x] for i, x in enumerate(labels)) + sum(transitions[x, y] for x, y in zip(labels, labels[1:])))
            for i, x in enumerate(labels):
                single[a + i, x] += weight
                if i:
                    joint[a + i, labels[i - 1], x] += weight
    assert np.allclose(languages.marginals(emissions, first, transitions), single / single.sum(axis=1, keepdims=True))
    after, pair = languages.pair_marginals(emissions, first, transitions)
    assert [*after] == [1, 2, 3, 4, 7, 8, 9]
    assert np.allclose(pair, joint[after] / joint[after].sum(axis=(1, 2), keepdims=True))


def test_languages_of_words_in_mixed_text():
    # Made-up languages that share half of their letters.
    rnd = random.Random(4)
    speak = lambda letters, n: " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(n))
    alphabets = {"one": "abcdefgh", "two": "efghijkl"}
    rows = [(speak(alphabets[name], 60), name) for name in alphabets for _ in range(150)]
    field = languages.fit([t for t, _ in rows], [name for _, name in rows])
    right = total = 0
    for _ in range(40):
        parts = [(name, speak(alphabets[name], 12)) for name in ("one", "two", "one")]
        want = [name for name, part in parts for _ in part.split()]
        got = [name for _, name, _ in languages.label_words(field, " ".join(part for _, part in parts))]
        right, total = right + sum(a == b for a, b in zip(got, want)), total + len(want)
    assert right / total > 0.95
    assert languages.predict(field, ["² ½ ٣ _", "abc"])[0] == ["und", "one"]


def test_held_out_accuracy_of_the_trained_models(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table, labels = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    held = F.col("doc_id") % 5 == 0
    field = languages.learn(table.filter(~held), per_language=200)
    guessed = languages.identify(table.filter(held), field).filter("lang is not null")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert languages.predict(field, [None, "", "12 ..."])[0] == ["und"] * 3
    model = toxicity.learn(table, labels.filter(~held))
    scored = toxicity.score_texts(table.filter(held), model).join(labels, "doc_id")
    wrong = scored.filter((F.col("toxicity") >= 0.5).cast("int") != F.col("toxic")).count()
    assert wrong / scored.count() < 0.03
    assert toxicity.learn(table, labels.limit(0)) is None
    assert np.isfinite(toxicity.score(model, [None, "", "x" * 100_000])).all()
