"""Ready-to-run queries over a data folder, each applying one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (
    languages, mixing, nearest, negatives, packing, pseudonyms, quality, repeats, search, sharding, simhash, sketches, toxicity,
)
from jobtide.llm.tables import read_table

#: Key of the pseudonyms.  Whoever publishes a corpus sets their own in this Spark setting, whose name Spark redacts.
KEY_SETTING = "spark.jobtide.pseudonymSecret"
#: How much more often than the least repeated source any source may be read.
MOST_REPEATS = 1.5
SHARDS = 40


def _part(modulus: int) -> Column:
    """A document's place in a fixed split of all documents."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def tokenizer_definition(folder: str | None = None) -> str:
    """The word tokenizer's file, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, "jobtide")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest.nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def packed_pieces(docs: DataFrame, definition: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.tokenise(docs, definition).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_pieces(read_table(spark, sf_dir, "documents"), tokenizer_definition())


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many values were."""
    docs = pseudonyms.pseudonymise(read_table(spark, sf_dir, "documents"), pseudonym_key(spark), count="n_replaced")
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    field = languages.learn(docs.filter(_part(4) != 2))
    return languages.identify(docs.select("doc_id", (_part(4) == 2).alias("held_out"), "text"), field).drop("text")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they are."""
    return sketches.compare_with_edits(read_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels").filter(_part(5) != 0))
    scored = toxicity.score_texts(docs.select("doc_id", (_part(5) == 0).alias("held_out"), "text"), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("same_text"),
    )
    placed = sharding.shard_rows(docs, SHARDS, F.col("size"), F.col("same_text"))
    return placed.drop("same_text").withColumn("grown_shard", F.lit(None).cast("int"))


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier, as sizes and a checksum."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading order of a mix that repeats small sources up to half as often again as the largest."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", mixing.word_count().alias("tokens"))
    return mixing.mix_sources(docs, tokens=F.col("tokens"), repeats=MOST_REPEATS)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How good every document's text is, learned from the labels of three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.learn(docs, read_table(spark, sf_dir, "labels").filter(_part(4) != 2))
    scored = quality.score_texts(docs.select("doc_id", (_part(4) == 2).alias("held_out"), "text"), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def documents_for_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, by their shared terms."""
    return search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector and its five nearest of the same label: vectors of other labels that are nearly as near.

    Every seventh vector counts under the label after its own, as a set of
    mislabelled rows that the mining has to stand.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, sf_dir, "embeddings").withColumn("label", moved)
    return negatives.hard_negatives(vectors.filter("vec_id % 50 = 0"), vectors)
