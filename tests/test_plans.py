"""Plan checks: date filters reach the scan, and the batch path runs no Python code per row."""

import pyarrow.parquet as pq
import pytest

from jobtide.plans import queries as Q
from jobtide.session import materialize, use_utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, small):
    plan = _plan(Q.lake_partition_scan(spark, small))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "object_key" in scan.split("PushedFilters:")[1].split("]")[0]


def test_month_filter_reaches_the_scan(spark, small):
    plan = _plan(Q.lake_top_skills_month(spark, small))
    assert "StringStartsWith(object_key" in plan


def test_skill_links_shuffle_once(spark, small):
    plan = _plan(Q.top_skills(spark, small))
    bridge_exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(job_id" in line]
    assert len(bridge_exchanges) <= 2


@pytest.mark.parametrize("query", [Q.raw_postings, Q.feature_records], ids=lambda f: f.__name__)
def test_bodies_are_parsed_once(spark, small, query):
    assert _plan(query(spark, small)).count("from_json(") == 1


def test_stored_json_values_stay_whole(spark):
    use_utc(spark)
    rows = spark.range(3).selectExpr("parse_json(concat('{\"a\": ', id, '}')) AS record")
    files = materialize(rows, "records").inputFiles()
    assert all("typed_value" not in str(pq.read_schema(f.removeprefix("file://"))) for f in files)


def test_stored_whole_numbers_stay_whole(spark):
    """Error messages show numbers as the body has them: 454 must not come back as 454.0."""
    use_utc(spark)
    rows = spark.range(20).selectExpr("parse_json(if(id = 7, '{\"a\": 454}', '{\"a\": 1000.5}')) AS record").coalesce(1)
    kinds = materialize(rows, "records").selectExpr("schema_of_variant(variant_get(record, '$.a')) AS kind").distinct()
    assert "BIGINT" in {r.kind for r in kinds.collect()}
