"""Normalisation of raw job-board records into canonical postings.

All steps are narrow: one `select` over the flattened records, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import config
from jobtide.functions import jsonvalues as jv
from jobtide.functions.dates import iso_timestamp, normalise_posted_at
from jobtide.functions.salary import salary_range
from jobtide.functions.text import clean_text, fingerprint
from jobtide.sources import lake


def _envelope_fields() -> dict:
    return {
        "ingested_at": lake.envelope_text("ingested_at"),
        "query": lake.envelope_text("query"),
        "location": lake.envelope_text("location"),
    }


def raw_scan(raw_objects: DataFrame) -> DataFrame:
    """One row per raw record, with the envelope's fields and the record as JSON text.

    Input: parsed raw objects (`lake.zone_objects(..., "raw")`).
    """
    envelope = _envelope_fields() | {"count": lake.envelope_int("count")}
    rows = lake.records_of(raw_objects, keep=["object_key"], envelope=envelope)
    return rows.select(
        "object_key", "position", "ingested_at", "query", "location", "count", F.to_json("record").alias("record")
    )


def raw_records(raw_objects: DataFrame) -> DataFrame:
    """Flattened raw records with envelope context, keeping the record as VARIANT.

    Columns: object_key, landed_at, position, record, ingested_at, query,
    location.
    """
    rows = lake.records_of(raw_objects, keep=["object_key", "landed_at"], envelope=_envelope_fields())
    return rows.select("object_key", "landed_at", "position", "record", "ingested_at", "query", "location")


def clean_text_columns(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Stripped text of chosen record keys (exact keys, no alternates); blank or absent gives NULL."""
    keys = keys or ["id", "title", "company", "location"]
    staged = jv.with_fields(records.select("object_key", "position", "record"), "record", keys)
    staged = staged.selectExpr(
        "object_key", "position", *[f"{jv.python_text_sql('_v_' + k, '_v_' + k + '_kind')} AS _t_{k}" for k in keys]
    )
    return staged.select("object_key", "position", *[clean_text(F.col(f"_t_{k}")).alias(k) for k in keys])


def choose_aliases(records: DataFrame, aliases: list[tuple[str, str]], extra: list[str] = ()) -> DataFrame:
    """Resolve each (key, alternate) pair to one VARIANT column `_v_<key>`, plus its kind and Python text.

    The key's value wins when truthy (Python `a or b`).  Keys in `extra` are
    taken as they are, without an alternate.  Each step is its own
    projection so the JSON type tests are evaluated once per value.
    """
    base = [jv.q(c) for c in records.columns]
    staged = records.selectExpr(
        *base,
        *[f"{jv.field_sql('record', main)} AS _a_{main}" for main, _ in aliases],
        *[f"{jv.field_sql('record', alt)} AS _b_{main}" for main, alt in aliases],
        *[f"{jv.field_sql('record', k)} AS _v_{k}" for k in extra],
    )
    staged = jv.with_kinds(staged, [f"_a_{main}" for main, _ in aliases])
    staged = staged.selectExpr(
        *base,
        *[f"_v_{k}" for k in extra],
        *[
            f"CASE WHEN {jv.is_truthy_sql(f'_a_{m}', f'_a_{m}_kind')} THEN _a_{m} ELSE _b_{m} END AS _v_{m}"
            for m, _ in aliases
        ],
    )
    names = [m for m, _ in aliases] + list(extra)
    staged = jv.with_kinds(staged, [f"_v_{k}" for k in names])
    return staged.selectExpr("*", *[f"{jv.python_text_sql(f'_v_{k}', f'_v_{k}_kind')} AS _t_{k}" for k in names])


def posted_dates(records: DataFrame, aliases: list[tuple[str, str]] | None = None) -> DataFrame:
    """The first truthy posting date of each record, raw and brought to ISO text."""
    pairs = [p for p in (aliases or config.FIELD_ALIASES) if p[0] == "posted_at"]
    staged = choose_aliases(records.select("object_key", "position", "record"), pairs)
    return staged.select(
        "object_key",
        "position",
        F.col("_t_posted_at").alias("posted_raw"),
        normalise_posted_at(F.col("_v_posted_at_kind"), F.col("_t_posted_at"), jv.as_double("_v_posted_at")).alias(
            "posted_at"
        ),
    )


def normalise_postings(
    records: DataFrame,
    aliases: list[tuple[str, str]] | None = None,
    default_source: str = config.DEFAULT_SOURCE,
) -> DataFrame:
    """Map raw records of either feed shape onto the 15 canonical posting columns.

    Each canonical key takes its value when truthy, else the alternate key's;
    cleaning comes afterwards, so a blank first value wins and becomes NULL.
    `source` defaults to `default_source` only when the key is absent.  Also
    adds `clock`, the envelope's ingested_at as a TIMESTAMP (naive is UTC),
    and keeps object_key, landed_at and position.
    """
    aliases = aliases or config.FIELD_ALIASES
    base = records.select("object_key", "landed_at", "position", "record", "ingested_at", "query", "location")
    staged = choose_aliases(base.withColumnRenamed("location", "_env_location"), aliases, extra=["source"])
    staged = staged.withColumns(
        {
            "_salary": salary_range(
                F.when(jv.is_truthy("_v_salary"), F.col("_t_salary"))
            ),
            "_posted": normalise_posted_at(
                F.col("_v_posted_at_kind"),
                F.col("_t_posted_at"),
                jv.as_double("_v_posted_at"),
            ),
        }
    )
    return staged.select(
        "object_key",
        "landed_at",
        "position",
        clean_text(F.col("_t_id")).alias("job_id"),
        F.when(F.col("_v_source").isNull(), F.lit(default_source))
        .otherwise(clean_text(F.col("_t_source")))
        .alias("source"),
        clean_text(F.col("_t_title")).alias("title"),
        clean_text(F.col("_t_company")).alias("company"),
        clean_text(F.col("_t_location")).alias("location"),
        clean_text(F.col("_t_description")).alias("description"),
        clean_text(F.col("_t_url")).alias("url"),
        clean_text(F.col("_t_salary")).alias("salary_raw"),
        F.col("_salary.salary_min").alias("salary_min"),
        F.col("_salary.salary_max").alias("salary_max"),
        F.col("_salary.salary_avg").alias("salary_avg"),
        F.col("_posted").alias("posted_at"),
        F.col("ingested_at"),
        F.col("query").alias("search_query"),
        F.col("_env_location").alias("search_location"),
        iso_timestamp(F.col("ingested_at")).alias("clock"),
    )


def salary_ranges(postings: DataFrame) -> DataFrame:
    """Salary text with its derived minimum, maximum and midpoint."""
    return postings.select("object_key", "position", "salary_raw", "salary_min", "salary_max", "salary_avg")


def with_fingerprint(postings: DataFrame) -> DataFrame:
    """Add the case-insensitive dedup fingerprint of title, company, location and job_id."""
    return postings.withColumn(
        "fingerprint", fingerprint(F.col("title"), F.col("company"), F.col("location"), F.col("job_id"))
    )

