"""Tagging of processed postings: search text, skills, experience level, work mode.

Everything here is a narrow projection: no shuffle, whole-row regex
matching in the JVM, one alternation regex per label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import config
from jobtide.functions import jsonvalues as jv
from jobtide.functions import tagging
from jobtide.functions.dates import iso_utc_text
from jobtide.functions.text import search_text
from jobtide.sources import lake


def typed_canonical(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 15 canonical fields of curated records, typed; a value of the wrong JSON type is NULL."""
    keep = keep if keep is not None else ["object_key", "landed_at", "position"]
    staged = jv.with_fields(records.select(*keep, "record"), "record", config.CANONICAL_COLUMNS)
    cols = []
    for c in config.CANONICAL_COLUMNS:
        typed = jv.as_double_sql if c in config.CANONICAL_DOUBLE_COLUMNS else jv.as_string_sql
        cols.append(f"{typed('_v_' + c, '_v_' + c + '_kind')} AS {c}")
    return staged.selectExpr(*[jv.q(k) for k in keep], *cols)


def typed_features(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical and tagging fields of feature records, typed; wrong JSON types are NULL."""
    keep = keep if keep is not None else ["object_key", "landed_at", "position"]
    base = typed_canonical(records.select(*keep, "record"), keep + ["record"])
    extra = ["skills", "skill_count", "experience_level", "work_mode", "feature_extracted_at"]
    staged = jv.with_fields(base, "record", extra)
    return staged.select(
        *keep,
        *config.CANONICAL_COLUMNS,
        jv.as_string_array("_v_skills").alias("skills"),
        jv.as_int("_v_skill_count").alias("skill_count"),
        jv.as_string("_v_experience_level").alias("experience_level"),
        jv.as_string("_v_work_mode").alias("work_mode"),
        jv.as_string("_v_feature_extracted_at").alias("feature_extracted_at"),
    )


def with_search_text(postings: DataFrame) -> DataFrame:
    """Add `search_text`: lower-cased non-empty title, description and location joined by spaces."""
    return postings.withColumn("search_text", search_text(F.col("title"), F.col("description"), F.col("location")))


def enrich_postings(postings: DataFrame, run_ts: Column) -> DataFrame:
    """Add skills, skill_count, experience_level, work_mode and feature_extracted_at; keep every input column.

    `run_ts` is the extraction time (TIMESTAMP), written as ISO text with +00:00.
    """
    tagged = with_search_text(postings).withColumn("skills", tagging.skill_tags(F.col("search_text")))
    return tagged.withColumns(
        {
            "skill_count": F.size("skills"),
            "experience_level": tagging.experience_level(F.col("search_text")),
            "work_mode": tagging.work_mode(F.col("search_text")),
            "feature_extracted_at": iso_utc_text(run_ts),
        }
    ).drop("search_text")


def curated_records(objects: DataFrame) -> DataFrame:
    """Records of parsed curated objects with object_key, landed_at, position, record and key date parts."""
    rows = lake.records_of(objects, keep=["object_key", "landed_at"])
    return lake.with_key_date(rows.select("object_key", "landed_at", "position", "record"))
