"""Stage jobs: idempotent reruns, per-object partition replacement, one insight row per day."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from jobtide.plans import jobs
from jobtide.session import workspace


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def _folder(spark, name):
    return os.path.join(workspace(spark), "tests", uuid.uuid4().hex, name)


def test_rewriting_an_object_replaces_only_its_partition(spark):
    path = _folder(spark, "processed")
    first = spark.createDataFrame(
        [("a", 0, "2026", "01", "02", "o1"), ("b", 1, "2026", "01", "02", "o1"), ("c", 0, "2026", "01", "03", "o2")],
        "job_id string, position int, year string, month string, day string, batch_key string",
    )
    jobs._write_partitioned(first, path, jobs.PROCESSED_PARTITIONS)
    rewrite = spark.createDataFrame(
        [("z", 0, "2026", "01", "02", "o1")],
        "job_id string, position int, year string, month string, day string, batch_key string",
    )
    jobs._write_partitioned(rewrite, path, jobs.PROCESSED_PARTITIONS)
    got = sorted((r["batch_key"], r["job_id"]) for r in spark.read.parquet(path).collect())
    assert got == [("o1", "z"), ("o2", "c")]


def test_insight_rerun_keeps_one_row_per_day(spark, small):
    table = _folder(spark, "daily_insight")
    jobs.daily_insight_upsert(spark, small, table=table)
    again = jobs.daily_insight_upsert(spark, small, table=table)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("insight_date").distinct().count() == again.count()


def test_load_job_is_idempotent(spark, small):
    once = jobs.load_job(spark, small, out=_folder(spark, "load1"))
    twice = jobs.load_job(spark, small, out=_folder(spark, "load2"))
    cols = [c for c in once.columns]
    assert sorted(map(tuple, once.select(cols).collect()), key=str) == sorted(map(tuple, twice.select(cols).collect()), key=str)
    assert once.count() == once.select("job_id").distinct().count()


def test_transform_job_writes_output_and_index(spark, small):
    out = _folder(spark, "transform")
    rows = jobs.transform_job(spark, small, out=out)
    index = spark.read.parquet(os.path.join(out, "dedup_index"))
    assert index.count() == index.select("fingerprint").distinct().count()
    written = rows.select("fingerprint").distinct()
    assert written.join(index, "fingerprint", "left_anti").count() == 0
    zone = jobs._read_partitioned(spark, os.path.join(out, "processed"))
    assert zone.select(rows.columns).exceptAll(rows).isEmpty() and zone.count() == rows.count()
    folders = {os.path.dirname(f) for f in zone.inputFiles()}
    assert len(folders) == zone.select("year", "month", "day").distinct().count()
    totals = spark.read.parquet(os.path.join(out, "stage_totals")).first()
    assert totals["written"] == rows.count()
    assert totals["records_read"] == totals["written"] + totals["duplicates"]
    assert rows.filter(F.col("batch_key").isNull()).count() == 0


def test_sinks_return_what_the_zone_holds_without_listing_it(spark, small):
    for sink in (jobs.processed_sink, jobs.features_sink):
        out = os.path.join(workspace(spark), "tests", uuid.uuid4().hex)
        rows = sink(spark, small, out=out)
        assert not [f for f in rows.inputFiles() if out in f]
        stored = jobs._read_partitioned(spark, out).select(*rows.columns)
        assert rows.count() == stored.count() and rows.exceptAll(stored).isEmpty()
