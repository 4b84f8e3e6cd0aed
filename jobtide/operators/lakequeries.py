"""Queries over the lake zones, as an analyst would run them on the JSON objects.

Lake rows are the records of each distinct object key whose body parses;
repeated records count each time, before any dedup or quality gate, so lake
totals differ from warehouse totals.  Date filters become ranges on the
object key (`<zone>/year=YYYY/month=MM/day=DD/...` sorts in date order), which
Parquet statistics can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions import jsonvalues as jv


def key_prefix(zone: str, day: dt.date) -> str:
    """Object-key prefix of one day in a zone."""
    return f"{zone}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}/"


def key_range_filter(zone: str, start: dt.date, end: dt.date):
    """Predicate on object_key selecting the days from `start` to `end` inclusive."""
    upper = key_prefix(zone, end + dt.timedelta(days=1))
    return (F.col("object_key") >= F.lit(key_prefix(zone, start))) & (F.col("object_key") < F.lit(upper))


def month_filter(zone: str, year: str, month: str):
    """Predicate on object_key selecting one month of a zone."""
    return F.col("object_key").startswith(f"{zone}/year={year}/month={month}/")


def feature_lake_rows(records: DataFrame) -> DataFrame:
    """Typed lake columns of feature records: company, experience_level, work_mode, skills, salary_avg."""
    keys = ["job_id", "company", "experience_level", "work_mode", "salary_avg"]
    staged = jv.with_fields(records, "record", keys + ["skills"])
    cols = {k: jv.as_string(f"_v_{k}") for k in keys if k != "salary_avg"}
    cols["salary_avg"] = jv.as_double("_v_salary_avg")
    cols["skills"] = jv.as_string_array("_v_skills")
    out = staged.withColumns(cols)
    return out.drop(*[c for c in out.columns if c.startswith("_v_")])


def top_skills_month(rows: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most tagged skills (ties by name); each element of a row's skills counts once."""
    return (
        rows.select(F.explode("skills").alias("skill"))
        .filter(F.col("skill").isNotNull())
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("demand_count"))
        .orderBy(F.col("demand_count").desc(), F.col("skill").asc())
        .limit(k)
    )


def salary_by_level(rows: DataFrame) -> DataFrame:
    """Mean salary (0 dp) and rows per experience level, over rows whose salary_avg is a number."""
    return (
        rows.filter(F.col("salary_avg").isNotNull())
        .groupBy("experience_level")
        .agg(F.round(F.avg("salary_avg"), 0).alias("avg_salary"), F.count(F.lit(1)).alias("job_count"))
    )


def daily_volume(rows: DataFrame) -> DataFrame:
    """Rows and distinct non-null companies per partition day."""
    return rows.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("total_jobs"), F.count_distinct("company").alias("unique_companies")
    )


def work_modes(rows: DataFrame) -> DataFrame:
    """Rows per work_mode value (NULL is its own row)."""
    return rows.groupBy("work_mode").agg(F.count(F.lit(1)).alias("count"))


def processed_company(records: DataFrame) -> DataFrame:
    """Processed lake rows with company typed as text."""
    return records.withColumn("company", jv.string_at("record", "company"))
