"""The pipeline's stage jobs: each reads its inputs, writes its outputs, and returns what it wrote.

Outputs go to a folder under the shared workspace (`spark.checkpoint.dir`)
unless a location is given.  Writes follow a fixed order so a stopped job
can simply be rerun: data first, then the state that marks it done (the
dedup index after the processed zone; the warehouse tables together in a
new version folder whose `_COMMITTED` marker is written last).
Partitioned outputs are repartitioned on their partition columns first,
so each partition folder gets one file instead of one per task.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import config
from jobtide.functions.dates import iso_timestamp
from jobtide.operators import dedup, enrich, metrics, normalise, quality, ranges, reports, warehouse
from jobtide.plans import queries as Q
from jobtide.session import materialize, run_folder, use_utc, workspace
from jobtide.sources import lake, versions

RUN_DATE = ["year", "month", "day"]
PROCESSED_PARTITIONS = [*RUN_DATE, "batch_key"]


def _write_partitioned(df: DataFrame, path: str, partitions: list[str], mode: str = "overwrite", by_size: bool = False) -> None:
    """Replace the partitions that `df` has rows for; with `by_size`, one that holds very many rows gets several files."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = df.hint("rebalance", *partitions) if by_size else df.repartition(*partitions)
        rows.write.mode(mode).partitionBy(*partitions).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _stored_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` into a zone with one folder per source object, and return them.

    They come from a flat copy.  Finding them again in the zone would list
    every folder, which takes a task and an answer to the driver for each.
    """
    rows = materialize(rows, "rows")
    _write_partitioned(rows, path, PROCESSED_PARTITIONS)
    # A folder name can't tell empty text from NULL; readers of the zone get NULL.
    return rows.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in PROCESSED_PARTITIONS})


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A written zone with its partition columns as text: month `08` stays `08`."""
    found = spark.read.parquet(path).schema
    kinds = [T.StructField(f.name, T.StringType() if f.name in PROCESSED_PARTITIONS else f.dataType) for f in found]
    return spark.read.schema(T.StructType(kinds)).parquet(path)


def _date_parts(ts_col) -> list:
    return [
        F.date_format(ts_col, "yyyy").alias("year"),
        F.date_format(ts_col, "MM").alias("month"),
        F.date_format(ts_col, "dd").alias("day"),
    ]


# ---------------------------------------------------------------- sinks


def processed_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store processed records as flat typed rows partitioned by key date and source object.

    Rewriting an object replaces only its partition (dynamic overwrite).
    """
    use_utc(spark)
    out = out or os.path.join(run_folder(spark, "processed_sink"), "processed")
    recs = Q.processed_records(spark, root)
    rows = enrich.typed_canonical(recs, ["object_key", "position", "year", "month", "day"])
    return _stored_rows(rows.withColumnRenamed("object_key", "batch_key"), out)


def features_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store tagged feature records as flat typed rows partitioned by key date and source object."""
    use_utc(spark)
    out = out or os.path.join(run_folder(spark, "features_sink"), "features")
    recs = Q.feature_records(spark, root)
    rows = enrich.typed_features(recs, ["object_key", "position", "year", "month", "day"])
    cols = [*config.CANONICAL_COLUMNS, *config.FEATURE_COLUMNS, "batch_key", "position", "year", "month", "day"]
    return _stored_rows(rows.withColumnRenamed("object_key", "batch_key"), out).select(*cols)


def read_feature_partitions(spark: SparkSession, path: str, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Read a written features zone for a date range; the filter prunes partition folders."""
    key = F.concat_ws("-", "year", "month", "day")
    return _read_partitioned(spark, path).filter(
        (key >= F.lit(from_date.isoformat())) & (key <= F.lit(to_date.isoformat()))
    )


def raw_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Wrap fetched records into one envelope per (query, location, run), stored by run date.

    The fetched records are stood in by the records of every parseable raw
    body (byte-identical bodies once).  Each envelope is written as one
    JSON object under year=/month=/day=/envelope=<query>_<location>_<HHMMSS>_<hash>
    (the hash keeps names apart that differ in symbols only); a run with no
    records writes nothing.
    """
    use_utc(spark)
    out = out or os.path.join(run_folder(spark, "raw_landing"), "raw")
    objs = lake.read_table(spark, root, "raw_envelopes")
    objs = objs.withColumn("_body_hash", F.sha2("body", 256))
    first = objs.groupBy("_body_hash").agg(F.min("object_key").alias("object_key"))
    objs = objs.join(first, ["_body_hash", "object_key"], "left_semi").drop("_body_hash")
    recs = normalise.raw_records(lake.parse_bodies(objs, "raw"))
    grouped = recs.groupBy("query", "location", "ingested_at").agg(
        F.array_sort(F.collect_list(F.struct("object_key", "position", F.to_json("record").alias("r")))).alias("_rs")
    )
    run = iso_timestamp(F.col("ingested_at"))
    envelopes = grouped.select(
        "ingested_at",
        "query",
        "location",
        F.size("_rs").cast("int").alias("count"),
        F.transform("_rs", lambda x: x["r"]).alias("records"),
        *_date_parts(run),
        F.regexp_replace(
            F.concat_ws("_", "query", "location", F.date_format(run, "HHmmss"), F.hex(F.hash("query", "location"))),
            r"[^A-Za-z0-9_-]+", "_",
        ).alias("envelope"),
    )
    # The records are JSON already: they go into the object as they are, not as text inside it.
    head = F.to_json(F.struct("ingested_at", "query", "location", "count"))
    body = F.concat(F.expr("left(head, length(head) - 1)"), F.lit(',"records":['), F.array_join("records", ","), F.lit("]}"))
    places = ["year", "month", "day", "envelope"]
    written = envelopes.withColumn("head", head).select(body.alias("value"), *places)
    written.repartition(*places).write.mode("overwrite").partitionBy(*places).text(out)
    return envelopes.drop("envelope")


# ---------------------------------------------------------------- stage jobs


def transform_job(spark: SparkSession, root: str, out: str | None = None, with_index: bool = True) -> DataFrame:
    """Raw objects to canonical postings with 30-day dedup; writes the processed zone, counts and the new index.

    Order of writes: processed rows, per-object counts, then the dedup index,
    so an index never claims rows that were not written.
    """
    use_utc(spark)
    out = out or run_folder(spark, "transform_job")
    # Admissions feed both the processed zone and the new index: compute them once.
    admitted = materialize(Q.transform_rows(spark, root, with_index=with_index), "admitted")
    rows = admitted.select(
        *config.CANONICAL_COLUMNS,
        "fingerprint",
        F.col("object_key").alias("batch_key"),
        "position",
        "clock",
        *_date_parts(F.col("clock")),
    )
    # Every run takes all objects, so none is ever replaced alone: a folder for each would only cost time.
    _write_partitioned(rows.drop("clock"), os.path.join(out, "processed"), RUN_DATE, by_size=True)
    counts = dedup.stage_counts(Q.raw_objects(spark, root), admitted.select("object_key"))
    counts.write.mode("overwrite").parquet(os.path.join(out, "stage_counts"))
    counts = spark.read.parquet(os.path.join(out, "stage_counts"))
    counts.agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(~F.col("parsed")).alias("unparsed_objects"),
        F.sum("records_read").alias("records_read"),
        F.sum("written").alias("written"),
        F.sum("duplicates").alias("duplicates"),
    ).write.mode("overwrite").parquet(os.path.join(out, "stage_totals"))
    as_of = Q.latest_landing(spark, root, "raw_envelopes")
    old_index = lake.read_table(spark, root, "dedup_index") if with_index else spark.createDataFrame(
        [], "fingerprint string, admitted_at timestamp"
    )
    new_index = dedup.refresh_index(old_index, rows.select("fingerprint", "clock"), F.lit(as_of).cast("timestamp"))
    new_index.write.mode("overwrite").parquet(os.path.join(out, "dedup_index"))
    return rows.select(*config.CANONICAL_COLUMNS, "fingerprint", "batch_key", "position")


def raw_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the processed zone from the whole raw history, starting from an empty dedup index."""
    return transform_job(spark, root, out=out or run_folder(spark, "raw_backfill"), with_index=False)


def feature_job(spark: SparkSession, root: str, run_ts: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Tag every processed posting and write the features zone by run date and source object."""
    use_utc(spark)
    run_ts = run_ts or Q.latest_landing(spark, root, "processed_envelopes")
    out = out or os.path.join(run_folder(spark, "feature_job"), "features")
    objs = lake.read_table(spark, root, "processed_envelopes").filter(F.col("object_key").startswith("processed/"))
    objs = lake.parse_bodies(lake.first_announcements(objs), "processed")
    unparsed = objs.filter(~F.col("parsed")).select("object_key")
    unparsed.write.mode("overwrite").parquet(out + "_unparsed")
    recs = enrich.curated_records(objs)
    typed = enrich.typed_canonical(recs, ["object_key", "position"])
    ts = F.lit(run_ts).cast("timestamp")
    tagged = enrich.enrich_postings(typed, ts).withColumnRenamed("object_key", "batch_key")
    tagged = tagged.select("*", *_date_parts(ts))
    cols = [*config.CANONICAL_COLUMNS, *config.FEATURE_COLUMNS, "batch_key", "position"]
    return _stored_rows(tagged, out).select(*cols)


def load_job(
    spark: SparkSession, root: str, as_of=None, load_date=None, out: str | None = None, store: str | None = None
) -> DataFrame:
    """Validate feature batches, quarantine bad rows, gate batches, and upsert the star schema.

    All four warehouse tables are written into a new version folder; the
    `_COMMITTED` marker is written last, so readers never see a partial load.
    With `store`, the load starts from the version published there last (the
    folder's own tables before the first) and publishes the new one.
    """
    use_utc(spark)
    workspace(spark)
    as_of = as_of or Q.latest_landing(spark, root, "feature_envelopes")
    load_date = load_date or as_of.date()
    out = out or run_folder(spark, "load_job")
    validated, report = Q.checked_features(spark, root, as_of)
    report = materialize(report, "report")
    report.write.mode("overwrite").parquet(os.path.join(out, "dq_report"))
    validated.filter(~F.col("valid")).select(
        "object_key", "position", "job_id", "problems", F.to_json("record").alias("record")
    ).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    verdicts = quality.gate(report)
    verdicts.write.mode("overwrite").parquet(os.path.join(out, "gate_verdicts"))
    clean = validated.filter("valid").select(
        "object_key", "position", "job_id", "warned", F.to_json("record").alias("record")
    )
    clean.write.mode("overwrite").parquet(os.path.join(out, "clean"))
    gated = quality.gated_records(validated, verdicts)
    loaded = warehouse.fact_projection(
        gated.select("object_key", "landed_at", "position", "record"), F.lit(load_date).cast("date")
    ).withColumn("ord", F.struct("landed_at", "object_key", "position"))
    loaded = materialize(loaded, "loaded")
    given = Q.warehouse_tables(spark, root)
    star = ("dim_company", "dim_skill", "fact_job_posting", "bridge_job_skill")
    t = {name: versions.read_current(spark, store, name, given[name]) for name in star}
    created = F.lit(dt.datetime.combine(load_date, dt.time())).cast("timestamp")
    dim_company = warehouse.upsert_dim_company(t["dim_company"], loaded, created)
    dim_skill = warehouse.upsert_dim_skill(t["dim_skill"], loaded, created)
    version = os.path.join(out, "warehouse")
    dim_company.write.mode("overwrite").parquet(os.path.join(version, "dim_company"))
    dim_skill.write.mode("overwrite").parquet(os.path.join(version, "dim_skill"))
    dim_company = spark.read.parquet(os.path.join(version, "dim_company"))
    dim_skill = spark.read.parquet(os.path.join(version, "dim_skill"))
    fact = warehouse.upsert_fact(t["fact_job_posting"], loaded, dim_company)
    bridge = warehouse.upsert_bridge(t["bridge_job_skill"], loaded, dim_skill)
    # One load has one date: rebalancing splits it by size where hashing the date would not.
    fact.hint("rebalance", "load_date").write.mode("overwrite").partitionBy("load_date").parquet(
        os.path.join(version, "fact_job_posting")
    )
    bridge.write.mode("overwrite").parquet(os.path.join(version, "bridge_job_skill"))
    spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).isoformat(),)], "committed_at string").coalesce(
        1
    ).write.mode("overwrite").json(os.path.join(version, "_COMMITTED"))
    if store is not None:
        versions.publish(spark, store, version)
    points = metrics.loader_metric_points(report).withColumn("ts", F.current_timestamp())
    points.write.mode("append").parquet(os.path.join(out, "run_metrics"))
    fact = spark.read.parquet(os.path.join(version, "fact_job_posting"))
    return warehouse.with_company_name(fact, dim_company)


def star_load(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    """Load the feature batches into the warehouse; per batch: gate verdict, rows loaded and rows rejected.

    The new version of the four tables is published in `store`, by default a
    new folder under the workspace.
    """
    out = run_folder(spark, "star_load")
    load_job(spark, root, as_of=as_of, out=out, store=store or os.path.join(out, "store"))
    report = spark.read.parquet(os.path.join(out, "dq_report"))
    passed = F.col("pass_rate") >= config.PASS_RATE_THRESHOLD
    return report.select(
        "object_key",
        passed.alias("passed"),
        F.when(passed, F.col("valid")).otherwise(0).cast("int").alias("loaded"),
        F.col("invalid").cast("int").alias("rejected"),
    )


def export_warehouse_jdbc(version: str, url: str, properties: dict[str, str], mode: str = "overwrite") -> None:
    """Copy a committed warehouse version to a relational database over JDBC.

    Each table is written in one `write.jdbc` call; run it after the
    `_COMMITTED` marker exists so a partial load is never exported.
    """
    spark = SparkSession.getActiveSession()
    for name in ("dim_company", "dim_skill", "fact_job_posting", "bridge_job_skill"):
        spark.read.parquet(os.path.join(version, name)).write.jdbc(url, name, mode=mode, properties=properties)


def _write_reports(tables: dict[str, DataFrame], folder: str) -> None:
    fact = tables["fact_job_posting"]
    demand = reports.skill_demand_daily(fact, tables["bridge_job_skill"], tables["dim_skill"])
    demand.write.mode("overwrite").parquet(os.path.join(folder, "skill_demand_daily"))
    reports.salary_by_level_daily(fact).write.mode("overwrite").parquet(os.path.join(folder, "salary_by_level_daily"))


def report_store(spark: SparkSession) -> str:
    """Where report tables are published unless a job is told otherwise."""
    return os.path.join(workspace(spark), "jobtide", "tables", "reports")


def report_refresh(spark: SparkSession, root: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Rebuild the stored skill-demand and salary-by-level report tables.

    Both are written to a fresh folder, which then takes the place of the one
    published in `store` before: readers change over to both tables at once.
    """
    use_utc(spark)
    out = out or run_folder(spark, "report_refresh")
    _write_reports(Q.warehouse_tables(spark, root), out)
    versions.publish(spark, store or report_store(spark), out)
    return spark.read.parquet(os.path.join(out, "skill_demand_daily"))


def daily_insight_upsert(
    spark: SparkSession, root: str, from_date=None, to_date=None, table: str | None = None
) -> DataFrame:
    """Compute the insight rows of a date range and replace exactly those dates in the insight table."""
    use_utc(spark)
    table = table or os.path.join(workspace(spark), "jobtide", "tables", "daily_insight")
    rows = Q.insight_rows(spark, root, from_date, to_date)
    _write_partitioned(rows, table, ["insight_date"])
    computed = rows.select("insight_date")
    return spark.read.parquet(table).join(computed, "insight_date", "left_semi").select(
        "insight_date", "headline", "payload", "generated_at"
    )


def insight_job(spark: SparkSession, root: str, as_of=None, out: str | None = None, store: str | None = None) -> DataFrame:
    """The day's insight: refresh the report tables and weekly snapshot, then upsert the day's row.

    The three tables are published together in `store`, by default a new
    folder.  Given the same store, a later run goes on from the weekly
    snapshots and the insight rows of the ones before.
    """
    use_utc(spark)
    as_of = as_of or Q.latest_load_date(spark, root)
    out = out or run_folder(spark, "insight_job")
    store = store or os.path.join(out, "store")
    t, tables = Q.warehouse_tables(spark, root), os.path.join(out, "reports")
    _write_reports(t, tables)
    weeks = versions.read_current(spark, store, "trend_skill_weekly", t["trend_skill_weekly"])
    snapshot = reports.skill_weekly_snapshot(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"], weeks, F.lit(as_of).cast("date"))
    snapshot.write.mode("overwrite").parquet(os.path.join(tables, "trend_skill_weekly"))
    versions.publish(spark, store, tables)
    result = daily_insight_upsert(spark, root, as_of, as_of, table=os.path.join(store, "daily_insight"))
    spark.range(1).select(
        F.current_timestamp().alias("ts"),
        F.lit("insights").alias("stage"),
        F.lit("insights_generated").alias("metric"),
        F.lit(1.0).alias("value"),
        F.lit("Count").alias("unit"),
    ).write.mode("append").parquet(os.path.join(out, "run_metrics"))
    return result


def refresh_market_summaries(fact: DataFrame, table: str, days: DataFrame | None = None) -> DataFrame:
    """Store the summaries that `ranges.market_ranges` reads; with `days` (load_date), replace only those.

    After a load, pass `ranges.changed_days(before, after)`: a posting that has
    moved to another date then leaves its old one.
    """
    _write_partitioned(ranges.daily_summaries(fact, days), table, ["load_date"])
    return fact.sparkSession.read.parquet(table)


def market_ranges(spark: SparkSession, root: str, spans: list[tuple[dt.date, dt.date]] | None = None, table: str | None = None) -> DataFrame:
    """Median pay and hiring companies per level for ranges of load dates, by default those of 7, 30 and 90 days.

    The summaries are stored in `table` (by default a new folder under the
    workspace), and every range is answered from them alone.
    """
    use_utc(spark)
    table = table or os.path.join(run_folder(spark, "market_ranges"), "daily_summaries")
    stored = refresh_market_summaries(lake.read_table(spark, root, "fact_job_posting"), table)
    asked = ranges.usual_ranges(stored) if spans is None else spark.createDataFrame(spans, "first_day date, last_day date")
    return ranges.market_ranges(stored, asked)
