"""Market ranges from stored summaries against the fact itself, also after postings move to another day."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from jobtide.operators import ranges
from jobtide.plans import jobs
from jobtide.session import workspace
from jobtide.sources import lake


def _check(fact, result):
    rows = [(r.load_date, r.experience_level, r.company_id, r.salary_avg) for r in fact.collect()]
    spans, found = {(r.first_day, r.last_day) for r in result}, {(r.first_day, r.last_day, r.experience_level): r for r in result}
    assert len(found) == len(result)
    want = set()
    for first, last in spans:
        own = [r for r in rows if first <= r[0] <= last]
        for level in {r[1] for r in own}:
            want.add((first, last, level))
            here, got = [r for r in own if r[1] == level], found[first, last, level]
            companies, pay = len({r[2] for r in here}), [float(r[3]) for r in here if r[3] is not None]
            assert got.postings == len(here) and abs(got.companies - companies) <= 0.05 * companies
            if not pay:
                assert got.median_salary is None
                continue
            assert got.median_salary in pay
            assert max(sum(p < got.median_salary for p in pay), sum(p > got.median_salary for p in pay)) <= 0.51 * len(pay)
    assert want == {*found}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_usual_ranges(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    fact = lake.read_table(spark, root, "fact_job_posting")
    result = jobs.market_ranges(spark, root).collect()
    assert len({(r.first_day, r.last_day) for r in result}) == 3 * fact.select("load_date").distinct().count()
    _check(fact, result)


def test_only_changed_days_are_replaced(spark, data_root):
    fact = lake.read_table(spark, os.path.join(data_root, "sf0.1"), "fact_job_posting").filter("load_date < '2026-05-20'").cache()
    table = os.path.join(workspace(spark), "tests", uuid.uuid4().hex)
    jobs.refresh_market_summaries(fact, table)
    # All postings of one day move to another.
    day, other = dt.date(2026, 5, 8), dt.date(2026, 5, 12)
    moved = fact.withColumn("load_date", F.when(F.col("load_date") == day, F.lit(other)).otherwise(F.col("load_date")))
    changed = ranges.changed_days(fact, moved)
    assert {r[0] for r in changed.collect()} == {day, other}
    stored = jobs.refresh_market_summaries(moved, table, changed)
    spans = [(day, day), (day, other), (other, other), (dt.date(2026, 1, 1), dt.date(2027, 1, 1)), (other, other), (other, day)]
    result = ranges.market_ranges(stored, spark.createDataFrame(spans, "first_day date, last_day date")).collect()
    assert {(r.first_day, r.last_day) for r in result} == {*spans[1:4]}
    _check(moved, result)
