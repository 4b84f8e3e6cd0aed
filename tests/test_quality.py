"""Data-quality rules on made-up feature records, including odd ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from jobtide.operators import quality

AS_OF = dt.datetime(2026, 6, 1, 12, 0, 0)


def _records(spark, recs):
    rows = [("batch", i, json.dumps(r)) for i, r in enumerate(recs)]
    df = spark.createDataFrame(rows, "object_key string, position int, text string")
    return df.select("object_key", "position", F.parse_json("text").alias("record"))


def _problems(spark, recs):
    out = quality.validate(_records(spark, recs), F.lit(AS_OF).cast("timestamp")).orderBy("position")
    return [(r["problems"], r["valid"], r["warned"]) for r in out.collect()]


GOOD = {"job_id": "j", "title": "t", "company": "c", "salary_min": 80000, "salary_max": 90000.0, "salary_avg": 85000}


def test_record_errors(spark):
    recs = [
        dict(GOOD),
        {**GOOD, "job_id": ""},
        {**GOOD, "salary_min": "95000.5"},
        {**GOOD, "salary_min": 120000, "salary_max": 90000},
        {**GOOD, "salary_avg": 5},
        {**GOOD, "salary_min": True},
        {**GOOD, "salary_avg": 99000000.0},
        {**GOOD, "title": 42, "company": "  "},
    ]
    got = _problems(spark, recs)
    assert got[0] == ([], True, False)
    assert got[1][0] == ["missing required field 'job_id'"]
    assert got[2][0] == ["field 'salary_min' expected float, got str"]
    assert got[3][0] == ["salary_min (120000) greater than salary_max (90000)"]
    assert got[4][0] == ["salary_avg (5) outside plausible bounds"]
    assert got[5][0] == ["field 'salary_min' expected float, got bool"]
    assert got[6][0] == ["salary_avg (99000000.0) outside plausible bounds"]
    assert got[7][0] == ["field 'title' expected str, got int"]


def test_freshness_boundaries(spark):
    recs = [
        {**GOOD, "posted_at": (AS_OF - dt.timedelta(days=90, hours=23)).isoformat()},
        {**GOOD, "posted_at": (AS_OF - dt.timedelta(days=91)).isoformat()},
        {**GOOD, "posted_at": (AS_OF + dt.timedelta(seconds=1)).isoformat() + "Z"},
        {**GOOD, "posted_at": "yesterday"},
        {**GOOD, "posted_at": None},
        {**GOOD, "posted_at": (AS_OF - dt.timedelta(days=400)).isoformat()},
    ]
    warned = [w for _, _, w in _problems(spark, recs)]
    assert warned == [False, True, True, True, False, True]


def test_report_and_gate(spark):
    recs = [dict(GOOD)] * 4 + [{**GOOD, "job_id": None}]
    records = _records(spark, recs)
    validated = quality.validate(records, F.lit(AS_OF).cast("timestamp"))
    objects = spark.createDataFrame([("batch", True, json.dumps(recs))], "object_key string, parsed boolean, b string")
    objects = objects.select("object_key", "parsed", F.struct(F.parse_json("b").alias("records")).alias("envelope"))
    report = quality.batch_report(objects, validated).first()
    assert (report["total"], report["valid"], report["pass_rate"]) == (5, 4, 0.8)
    assert quality.gate(quality.batch_report(objects, validated)).first()["passed"] is True


def _report(spark, recs):
    records = _records(spark, recs) if recs else spark.createDataFrame(
        [], "object_key string, position int, text string"
    ).select("object_key", "position", F.parse_json("text").alias("record"))
    validated = quality.validate(records, F.lit(AS_OF).cast("timestamp"))
    objects = spark.createDataFrame([("batch", True, json.dumps(recs))], "object_key string, parsed boolean, b string")
    objects = objects.select("object_key", "parsed", F.struct(F.parse_json("b").alias("records")).alias("envelope"))
    return quality.gate(quality.batch_report(objects, validated)).first()


def test_three_of_four_fails_the_gate(spark):
    row = _report(spark, [dict(GOOD)] * 3 + [{**GOOD, "title": ""}])
    assert (row["pass_rate"], row["passed"]) == (0.75, False)


def test_empty_batch_passes(spark):
    row = _report(spark, [])
    assert (row["pass_rate"], row["passed"]) == (1.0, True)


def test_stale_row_is_kept_with_a_warning(spark):
    stale = {**GOOD, "posted_at": "2020-01-01T00:00:00Z"}
    problems, valid, warned = _problems(spark, [stale])[0]
    assert (problems, valid, warned) == ([], True, True)


def test_problems_follow_the_contract_order(spark):
    # Made up for the test: a wrong type in an early field, a later field missing, then a salary out of bounds.
    recs = [{"job_id": 17, "company": "Acme", "salary_min": "1", "salary_max": 5}]
    row = quality.validate(_records(spark, recs), F.lit(AS_OF).cast("timestamp")).first()
    assert row["problems"] == [
        "field 'job_id' expected str, got int",
        "missing required field 'title'",
        "field 'salary_min' expected float, got str",
        "salary_max (5) outside plausible bounds",
    ]
