"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays,
personal data gets pseudonyms, sources are mixed, and the mix is packed.  Each
stage is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import mixing, packing, pseudonyms, queries, simhash, toxicity
from jobtide.llm.tables import read_table
from jobtide.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold; the model learns from the labelled ones."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, model).filter("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints are linked within four bits."""
    return simhash.keep_first(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms of the same format."""
    changed = pseudonyms.pseudonymise(docs, queries.pseudonym_key(spark))
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to half as often again."""
    return mixing.mix_sources(docs, repeats=queries.MOST_REPEATS).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: every piece's token ids and its place."""
    return packing.pack(packing.tokenise(docs, queries.tokenizer_definition()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
