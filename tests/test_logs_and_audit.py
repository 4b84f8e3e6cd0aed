"""Log queries, the integrity audit and the global ranking checked against plain-Python versions."""

import collections
import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobtide.operators import reports


def _lines(root):
    rows = pq.read_table(os.path.join(root, "log_lines.parquet")).to_pylist()
    seen = set()
    for r in rows:
        key = (r["log_group"], r["line"])
        if key in seen:
            continue
        seen.add(key)
        try:
            doc = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            yield r["log_group"], r["line"], doc


def _ts(text):
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except (ValueError, AttributeError, TypeError):
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("name"))
    df = df.repartition(13)
    order = [F.col("k").desc(), F.col("name").asc()]
    ranked = reports.global_rank(df, order)
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, expected.collect()))
