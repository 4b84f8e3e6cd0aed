"""Ranking at size, written zones, landed objects, and loads that later loads build on."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from jobtide.operators import normalise, reports
from jobtide.plans import jobs
from jobtide.session import workspace
from jobtide.sources import lake


def _folder(spark, name):
    return os.path.join(workspace(spark), "tests", uuid.uuid4().hex, name)


def test_global_rank_keeps_every_row_once(spark):
    n = 30_000
    rows = spark.range(n).select(
        F.concat(F.lit("company "), "id").alias("name"), F.pmod(F.xxhash64("id"), F.lit(50)).alias("n"),
        *[F.sha2(F.concat(F.col("id").cast("string"), F.lit(str(i))), 256).alias(f"c{i}") for i in range(6)],
    )
    ranked = reports.global_rank(rows, [F.col("n").desc(), F.col("name")])
    got = ranked.agg(F.count("*"), F.countDistinct("name"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (n, n, n, 1, n)


def test_partition_columns_stay_text_and_select_dates_across_months(spark):
    path = _folder(spark, "features")
    rows = spark.createDataFrame(
        [("a", "2026", "08", "31", "o1"), ("b", "2026", "09", "01", "o2"), ("c", "2026", "10", "02", "o3")],
        "job_id string, year string, month string, day string, batch_key string",
    )
    jobs._write_partitioned(rows, path, jobs.PROCESSED_PARTITIONS)
    got = jobs.read_feature_partitions(spark, path, dt.date(2026, 8, 31), dt.date(2026, 9, 30)).collect()
    assert sorted((r["job_id"], r["month"], r["day"]) for r in got) == [("a", "08", "31"), ("b", "09", "01")]


def test_landed_objects_hold_the_same_records(spark, small):
    out = _folder(spark, "raw")
    listed = jobs.raw_landing(spark, small, out=out)
    files = spark.read.text(out, recursiveFileLookup=True).select(
        F.lit("raw/year=2026/month=01/day=01/x.json").alias("object_key"), F.current_timestamp().alias("landed_at"), F.col("value").alias("body")
    )
    read = normalise.raw_records(lake.parse_bodies(files, "raw")).select(F.to_json("record").alias("r"))
    want = listed.select(F.explode("records").alias("r"))
    assert want.count() > 0
    assert read.exceptAll(want).count() == want.exceptAll(read).count() == 0
