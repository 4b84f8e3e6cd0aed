"""Incidents, daily goals, learning paths and pay estimates on made-up tables."""

import datetime as dt
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from jobtide.operators import advice
from jobtide.plans import queries as Q
from jobtide.sources import lake

DAY = dt.datetime(2026, 5, 4)


def _points(spark, rows):
    """Rows (minutes after the first midnight, stage, metric, value) as run metrics."""
    full = [(DAY + dt.timedelta(minutes=m), stage, metric, value, "Count", []) for m, stage, metric, value in rows]
    return spark.createDataFrame(full, lake.TABLE_SCHEMAS["run_metrics"])


def _incidents(df):
    minutes = lambda t: int((t - DAY).total_seconds() / 60)
    return sorted((r.stage, r.alarm, minutes(r.started_at), minutes(r.ended_at), r.windows, r.worst) for r in df.collect())


# ---------------------------------------------------------------- advice


def _warehouse(spark, jobs, names):
    """Jobs (salary, level, mode, location, skills) as the tables that advice reads."""
    fact = [(f"j{i}", None if pay is None else pay, *rest) for i, (pay, *rest, _) in enumerate(jobs)]
    links = [(f"j{i}", names.index(s)) for i, (*_, skills) in enumerate(jobs) for s in skills]
    return (
        spark.createDataFrame(fact, "job_id string, pay double, experience_level string, work_mode string, location string")
        .withColumn("salary_avg", F.col("pay").cast("decimal(12,2)")).drop("pay"),
        spark.createDataFrame(links + links[:3] + [("gone", 0), ("j0", 99)], "job_id string, skill_id bigint"),
        spark.createDataFrame([*enumerate(names)], "skill_id bigint, skill_name string"),
    )


def test_learning_path_matches_a_plain_search(spark):
    rnd = random.Random(2)
    names = ["python", "sql", *"abcdefgh", "never"]
    jobs = [(rnd.choice([None, 50_000.0, 70_001.0, 90_000.5]), "mid", "remote", "x", rnd.sample(names[:-1], rnd.randint(0, 4))) for _ in range(300)]
    held, want, total = {"python", "sql"}, [], sum({*s} <= {"python", "sql"} and len(s) > 0 for *_, s in jobs)
    while len(held) < len(names):
        new = {n: [pay for pay, *_, s in jobs if s and {*s} <= held | {n} and not {*s} <= held] for n in names if n not in held}
        pick = min(new, key=lambda n: (-len(new[n]), n))
        paid = [p for p in new[pick] if p is not None]
        total += len(new[pick])
        want.append((len(want) + 1, pick, len(new[pick]), total, statistics.median(paid) if paid else None))
        held.add(pick)
    got = advice.learning_path(*_warehouse(spark, jobs, names)).orderBy("step")
    assert [tuple(r) for r in got.collect()] == want
    assert want[-1][3] == sum(len(s) > 0 for *_, s in jobs)
    assert [r.skill_name for r in advice.learning_path(*_warehouse(spark, [], ["b", "a"])).orderBy("step").collect()] == ["a", "b"]


def _errors(rows):
    known = [(float(r.salary_avg), r.estimated_salary) for r in rows if r.salary_avg is not None and 1_000 <= r.salary_avg <= 2_000_000]
    middle = statistics.median(p for p, _ in known)
    return sum(abs(p - e) for p, e in known) / sum(abs(p - middle) for p, _ in known)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_estimates_beat_or_meet_the_median(spark, data_root, scale):
    rows = Q.salary_estimates(spark, os.path.join(data_root, scale)).collect()
    assert len(rows) == lake.read_table(spark, os.path.join(data_root, scale), "fact_job_posting").count()
    assert all(1_000 <= r.estimated_salary <= 2_000_000 for r in rows)
    assert _errors(rows) <= 1.1


def test_estimates_follow_the_features(spark):
    rnd = random.Random(8)
    levels = {"entry": 40_000.0, "mid": 60_000.0, "senior": 90_000.0, None: 55_000.0}
    jobs = [(levels[level], level, rnd.choice(["remote", None]), rnd.choice("xyz"), rnd.sample("abc", 2)) for level in levels for _ in range(110)]
    odd = [(None, "new", "new", "new", []), (3.0, "mid", "remote", "x", []), (9e6, None, None, None, ["a"])]
    fact, bridge, skills = _warehouse(spark, jobs + odd, [*"abc"])
    before = {r.job_id: r for r in advice.salary_estimates(fact, bridge, skills).collect()}
    assert len(before) == len(jobs) + 3 and _errors(before.values()) <= 0.1

    # By place alone, with other salaries as they come.
    by_place = [(50_000.0 + 40_000 * (place == "x") + rnd.gauss(0, 2_000), "mid", "remote", place, []) for place in "xy" * 400]
    rows = advice.salary_estimates(*_warehouse(spark, by_place, ["a"])).collect()
    assert _errors(rows) < 0.5

    # A salary has no part in its own estimate.
    changed = fact.withColumn("salary_avg", F.when(F.col("job_id") == "j7", F.lit(1_900_000).cast("decimal(12,2)")).otherwise(F.col("salary_avg")))
    after = {r.job_id: r.estimated_salary for r in advice.salary_estimates(changed, bridge, skills).collect()}
    assert after["j7"] == pytest.approx(before["j7"].estimated_salary, abs=1e-6)
    few = advice.salary_estimates(*_warehouse(spark, odd, [*"abc"])).collect()
    assert all(1_000 <= r.estimated_salary <= 2_000_000 for r in few)
