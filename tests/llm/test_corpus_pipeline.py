"""The whole corpus pipeline, and each stage, on a small folder of made-up documents."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(d, 1, int("vile" in (t or ""))) for d, t, *_ in rows if d is not None and d % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean and toxic texts ("vile" stands for a toxic word), copies, and rows with nulls, an empty and a long text."""
    rnd = random.Random(1)
    words = ["".join(rnd.choices("aeinrst", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rnd.choices(words, k=40)) + (" vile vile" if i % 5 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(300)]
    rows += [(1000 + i, rows[1][1], "en", "s1", 0) for i in range(20)]
    rows += [(2000, "write to a.b@mail.example or 10.0.0.7", None, None, None), (2001, None, "en", "s0", None), (2002, "", None, "s0", 0)]
    rows += [(2003, " ".join(rnd.choices(words, k=30_000)), "en", "s2", 0)]
    return _write(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_stages_take_effect_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")], name
        kept[name] = docs.toPandas()
    assert not kept["toxicity"]["text"].fillna("").str.contains("vile").any()
    assert len(kept["toxicity"]) == 264
    # One of the 21 copies stays, and one of the two documents without words.
    assert len(kept["near_duplicates"]) == 264 - 20 - 1
    changed = kept["personal_data"].set_index("doc_id")["text"]
    assert changed[2000] != "write to a.b@mail.example or 10.0.0.7" and len(changed) == 243
    assert {*kept["mixing"]["doc_id"]} == {*changed.index}


def test_whole_pipeline(spark, folder):
    out = corpus_pipeline.run(spark, folder).toPandas()
    assert out["doc_id"].nunique() == 243
    assert out.groupby("sequence_id")["length"].sum().max() <= 4096
    long = out[out["doc_id"] == 2003]
    assert long["length"].sum() % long["doc_tokens"].max() == 0


def test_pipeline_of_an_empty_folder(spark, tmp_path):
    folder = _write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, folder).count() == 0
