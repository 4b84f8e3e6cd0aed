"""Readers for the job-posting lake and the warehouse tables.

The lake holds one row per stored JSON object: `object_key`, `landed_at`
and the `body` text.  Bodies are parsed with an explicit envelope schema
whose values are VARIANT, so every JSON type survives, and a corrupt-record
column marks bodies that are not valid JSON.  Records are flattened with
`posexplode`, keeping their 0-based list position as arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


ZONE_TABLES = ("raw_envelopes", "processed_envelopes", "feature_envelopes")

# Top-level keys of each zone's envelope; the first is the run time.
ENVELOPE_FIELDS = {
    "raw": ["ingested_at", "query", "location", "count", "records"],
    "processed": ["transformed_at", "count", "records"],
    "features": ["feature_extracted_at", "count", "records"],
}

CORRUPT = "_corrupt_record"

_KEY_DATE = r"year=(\d{4})/month=(\d{2})/day=(\d{2})/"

TABLE_SCHEMAS: dict[str, str] = {
    "raw_envelopes": "object_key string, landed_at timestamp, body string",
    "processed_envelopes": "object_key string, landed_at timestamp, body string",
    "feature_envelopes": "object_key string, landed_at timestamp, body string",
    "dedup_index": "fingerprint string, admitted_at timestamp",
    "dim_company": "company_id bigint, company_name string, created_at timestamp",
    "dim_skill": "skill_id bigint, skill_name string, category string, created_at timestamp",
    "fact_job_posting": (
        "job_id string, source string, title string, company_id bigint, location string, url string, "
        "salary_min decimal(12,2), salary_max decimal(12,2), salary_avg decimal(12,2), "
        "experience_level string, work_mode string, skill_count int, posted_at timestamp, "
        "ingested_at timestamp, feature_extracted_at timestamp, load_date date"
    ),
    "bridge_job_skill": "job_id string, skill_id bigint",
    "trend_skill_weekly": "week_start date, skill_name string, posting_count int, avg_salary decimal(12,2)",
    "run_metrics": (
        "ts timestamp, stage string, metric string, value double, unit string, "
        "dimensions array<struct<name:string,value:string>>"
    ),
    "log_lines": "log_group string, received_at timestamp, line string",
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the pipeline's Parquet tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def envelope_schema(zone: str) -> T.StructType:
    """Explicit envelope schema of a zone: every key as VARIANT, plus the corrupt-record column."""
    fields = [T.StructField(name, T.VariantType()) for name in ENVELOPE_FIELDS[zone]]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def parse_bodies(objects: DataFrame, zone: str) -> DataFrame:
    """Parse `body` into `envelope` and add `parsed` (false for invalid JSON)."""
    env = F.from_json(
        "body", envelope_schema(zone), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )
    return (
        objects.withColumn("envelope", env)
        .withColumn("parsed", F.col(f"envelope.{CORRUPT}").isNull())
        .drop("body")
    )


def first_announcements(objects: DataFrame) -> DataFrame:
    """One row per object_key: its first announcement (earliest landed_at).

    Curated objects can be announced more than once with the same key; a
    repeat adds nothing.  The result is hash-partitioned by object_key, so
    later per-object aggregations reuse that partitioning.
    """
    w = Window.partitionBy("object_key").orderBy(F.col("landed_at").asc(), F.col("body").asc())
    return objects.withColumn("_announcement", F.row_number().over(w)).filter("_announcement = 1").drop(
        "_announcement"
    )


def key_date_parts(object_key: Column) -> list[Column]:
    """year, month, day text taken from the `year=/month=/day=` part of an object key."""
    return [F.regexp_extract(object_key, _KEY_DATE, i) for i in (1, 2, 3)]


def with_key_date(df: DataFrame, key: str = "object_key") -> DataFrame:
    """Add year, month, day (zero-padded text) from the object key."""
    y, m, d = key_date_parts(F.col(key))
    return df.withColumns({"year": y, "month": m, "day": d})


def spread(objects: DataFrame, key: str = "object_key") -> DataFrame:
    """Hash-distribute objects over the cluster when the input has fewer splits than task slots.

    A lake table stored as a few large files (or one row group) would
    otherwise be parsed by a few tasks, and parsing is the costly step.  On
    inputs that already split into enough tasks this adds no shuffle.
    """
    slots = objects.sparkSession.sparkContext.defaultParallelism
    if objects.rdd.getNumPartitions() < slots:
        return objects.repartition(slots, key)
    return objects


def zone_objects(spark: SparkSession, root: str, zone: str, dedupe: bool | None = None) -> DataFrame:
    """Objects of a lake zone with parsed envelopes: object_key, landed_at, envelope, parsed.

    Curated zones (processed, features) keep each key's first announcement;
    raw objects are unique by key and every row is kept.
    """
    table = {"raw": "raw_envelopes", "processed": "processed_envelopes", "features": "feature_envelopes"}[zone]
    objects = read_table(spark, root, table)
    if dedupe is None:
        dedupe = zone != "raw"
    objects = first_announcements(objects) if dedupe else spread(objects)
    return parse_bodies(objects, zone)


def records_of(
    objects: DataFrame, keep: list[str] | None = None, envelope: dict[str, Column] | None = None
) -> DataFrame:
    """One row per element of `records` in parsed bodies: `position` (0-based) and `record` (VARIANT).

    Columns in `keep` are carried along, and envelope values in `envelope`
    (name -> expression) are extracted before the records are exploded, so
    no record row carries the whole body.  Bodies that did not parse, or
    whose `records` is not a list, give no rows.
    """
    keep = keep or []
    envelope = envelope or {}
    recs = F.when(F.col("parsed"), F.try_variant_get(F.col("envelope.records"), "$", "array<variant>"))
    # A filter on the objects, also the one that Spark adds for a plain explode, is moved before
    # the parsing and repeats it.  One on the position stays behind.
    return objects.select(
        *keep, *[c.alias(n) for n, c in envelope.items()], F.posexplode_outer(recs).alias("position", "record")
    ).filter("position IS NOT NULL")


def envelope_text(name: str) -> Column:
    """An envelope key's value as text (strings as written, other JSON as its text)."""
    return F.try_variant_get(F.col(f"envelope.{name}"), "$", "string")


def envelope_int(name: str) -> Column:
    """An envelope key's value as an integer, NULL when it is not a number."""
    return F.try_variant_get(F.col(f"envelope.{name}"), "$", "int")
