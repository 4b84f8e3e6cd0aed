"""The daily market insight: top skills, risers, remote share and medians, as one document per day.

Every part is computed for a table of insight dates at once (`days`, one
column `insight_date`), so a backfill of many days is one job, not a loop.
Fact rows reach a day by an equi-join on load_date; for the two-week riser
comparison each fact row is expanded to the 15 insight days it can count
for, which keeps the join an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide import config
from jobtide.functions.dates import iso_utc_text
from jobtide.functions.numbers import cents_rounded, median_cents, round_ratio
from jobtide.operators.reports import posting_skills


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy("insight_date").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)


def top_skills_by_day(
    fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, days: DataFrame, k: int = 5
) -> DataFrame:
    """Per insight day: the `k` skills with most postings loaded that day (rank, skill_name, demand)."""
    # The day's postings first: only they meet the links.
    loaded = fact.select("job_id", F.col("load_date").alias("insight_date")).join(days, "insight_date")
    today = posting_skills(loaded, bridge, dim_skill, ["insight_date"])
    counts = today.groupBy("insight_date", "skill_name").agg(F.count(F.lit(1)).alias("demand"))
    return _ranked(counts, [F.col("demand").desc(), F.col("skill_name").asc()], k)


def rising_skills_by_day(
    fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, days: DataFrame, k: int = 5, min_current: int = 3
) -> DataFrame:
    """Per insight day D: skills by % growth of postings in [D-7, D] over [D-14, D-7)."""
    # Each day asks for 15 load dates; only postings of those dates meet the links.
    asked = F.explode(F.sequence(F.date_sub("insight_date", 14), F.col("insight_date"))).alias("load_date")
    loaded = fact.select("job_id", "load_date").join(days.select("insight_date", asked), "load_date")
    spread = posting_skills(loaded, bridge, dim_skill, ["load_date", "insight_date"])
    lag = F.datediff("insight_date", "load_date")
    counts = spread.groupBy("insight_date", "skill_name").agg(
        F.count_if(lag <= 7).alias("current_count"), F.count_if(lag > 7).alias("prior_count")
    )
    scored = counts.filter(F.col("current_count") >= min_current).withColumn(
        "pct_change",
        round_ratio(
            (F.col("current_count") - F.col("prior_count")) * 100, F.greatest(F.col("prior_count"), F.lit(1)), 1
        ),
    )
    return _ranked(scored, [F.col("pct_change").desc(), F.col("skill_name").asc()], k)


def remote_share_by_day(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Per insight day: % of postings loaded that day that are remote (1 dp); NULL when there are none."""
    today = fact.select("load_date", "work_mode").join(days, fact["load_date"] == days["insight_date"], "right")
    agg = today.groupBy("insight_date").agg(
        F.count_if(F.col("work_mode") == "remote").alias("_remote"), F.count("load_date").alias("_all")
    )
    return agg.select("insight_date", round_ratio(F.col("_remote") * 100, F.col("_all"), 1).alias("remote_share_pct"))


def median_salary_by_day(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Per insight day and level: exact median salary of postings loaded that day (0 dp)."""
    today = fact.filter(F.col("salary_avg").isNotNull()).join(days, fact["load_date"] == days["insight_date"])
    agg = today.groupBy("insight_date", "experience_level").agg(median_cents(F.col("salary_avg")).alias("_m"))
    return agg.select("insight_date", "experience_level", cents_rounded(F.col("_m"), 0).alias("median_salary"))


def payload(
    fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, days: DataFrame, generated_at: Column
) -> DataFrame:
    """One insight document per day, nested as lists of structs; empty parts are empty lists."""
    top_entry = F.struct("_rank", F.struct(F.col("skill_name").alias("skill"), "demand").alias("v"))
    top = top_skills_by_day(fact, bridge, dim_skill, days).groupBy("insight_date").agg(
        F.array_sort(F.collect_list(top_entry)).alias("_t")
    )
    rise = rising_skills_by_day(fact, bridge, dim_skill, days).groupBy("insight_date").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "_rank",
                    F.struct(
                        F.col("skill_name").alias("skill"),
                        F.col("current_count").alias("current"),
                        F.col("prior_count").alias("prior"),
                        "pct_change",
                    ).alias("v"),
                )
            )
        ).alias("_r")
    )
    med = median_salary_by_day(fact, days).groupBy("insight_date").agg(
        F.collect_list(F.struct(F.col("experience_level").alias("level"), "median_salary")).alias("_m")
    )
    remote = remote_share_by_day(fact, days)
    level_order = F.array_sort(
        F.col("_m"),
        lambda a, b: F.when(a["median_salary"].isNull() & b["median_salary"].isNull(), _cmp(a["level"], b["level"]))
        .when(a["median_salary"].isNull(), 1)
        .when(b["median_salary"].isNull(), -1)
        .when(a["median_salary"] > b["median_salary"], -1)
        .when(a["median_salary"] < b["median_salary"], 1)
        .otherwise(_cmp(a["level"], b["level"])),
    )
    joined = days.join(top, "insight_date", "left").join(rise, "insight_date", "left").join(
        med, "insight_date", "left"
    ).join(remote, "insight_date", "left")
    top_t = "array<struct<skill:string,demand:bigint>>"
    rise_t = "array<struct<skill:string,current:bigint,prior:bigint,pct_change:double>>"
    med_t = "array<struct<level:string,median_salary:double>>"
    return joined.select(
        "insight_date",
        generated_at.alias("generated_at"),
        F.coalesce(F.transform("_t", lambda x: x["v"]), F.array().cast(top_t)).alias("top_skills"),
        F.coalesce(F.transform("_r", lambda x: x["v"]), F.array().cast(rise_t)).alias("rising_skills"),
        F.col("remote_share_pct"),
        F.coalesce(level_order, F.array().cast(med_t)).alias("median_salary_by_level"),
    )


def _cmp(a: Column, b: Column) -> Column:
    # Ascending comparison with NULL last.
    return (
        F.when(a.isNull() & b.isNull(), 0)
        .when(a.isNull(), 1)
        .when(b.isNull(), -1)
        .when(a < b, -1)
        .when(a > b, 1)
        .otherwise(0)
    )


def _one_decimal(x: Column) -> Column:
    return F.format_string("%.1f", x)


def headline(doc: DataFrame, empty: str = config.EMPTY_HEADLINE) -> Column:
    """One-line headline: top skill, the first riser if it grew, the remote share; else a fixed sentence."""
    top = F.element_at("top_skills", 1)
    rise = F.element_at("rising_skills", 1)
    parts = F.array_compact(
        F.array(
            F.when(
                F.size("top_skills") > 0,
                F.format_string("Top skill today: %s (%d postings)", top["skill"], top["demand"]),
            ),
            F.when(
                (F.size("rising_skills") > 0) & (rise["pct_change"] > 0),
                F.concat(
                    F.lit("Fastest riser: "),
                    rise["skill"],
                    F.lit(" (+"),
                    _one_decimal(rise["pct_change"]),
                    F.lit("% WoW)"),
                ),
            ),
            F.when(
                F.col("remote_share_pct").isNotNull(),
                F.concat(F.lit("Remote share: "), _one_decimal(F.col("remote_share_pct")), F.lit("%")),
            ),
        )
    )
    return F.when(F.size(parts) > 0, F.array_join(parts, " | ")).otherwise(F.lit(empty))


def insight_rows(
    fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, days: DataFrame, run_ts: Column
) -> DataFrame:
    """Stored insight rows: insight_date, headline, payload (JSON text keeping nulls), generated_at."""
    doc = payload(fact, bridge, dim_skill, days, iso_utc_text(run_ts))
    body = F.to_json(
        F.struct("generated_at", "top_skills", "rising_skills", "remote_share_pct", "median_salary_by_level"),
        {"ignoreNullFields": "false"},
    )
    return doc.select(
        "insight_date", headline(doc).alias("headline"), body.alias("payload"), run_ts.alias("generated_at")
    )


# Reference SQL (DuckDB dialect) for the insight parts, for the newest load
# date of the fact; tests compare the Spark parts with these.

_AS_OF = "(SELECT MAX(load_date) FROM fact_job_posting)"
_SKILLED_POSTINGS = """
    SELECT f.job_id, f.load_date, s.skill_name
    FROM (SELECT DISTINCT job_id, skill_id FROM bridge_job_skill) b
    JOIN fact_job_posting f ON f.job_id = b.job_id JOIN dim_skill s ON s.skill_id = b.skill_id
"""

INSIGHT_TOP_SKILLS_SQL = f"""
SELECT skill_name, COUNT(*) AS demand FROM ({_SKILLED_POSTINGS})
WHERE load_date = {_AS_OF}
GROUP BY skill_name ORDER BY demand DESC, skill_name LIMIT 5
"""

INSIGHT_RISING_SKILLS_SQL = f"""
WITH counts AS (
    SELECT skill_name,
           COUNT(*) FILTER (WHERE load_date >= {_AS_OF} - 7 AND load_date <= {_AS_OF}) AS current_count,
           COUNT(*) FILTER (WHERE load_date >= {_AS_OF} - 14 AND load_date < {_AS_OF} - 7) AS prior_count
    FROM ({_SKILLED_POSTINGS}) GROUP BY skill_name
)
SELECT skill_name, current_count, prior_count,
       CAST(ROUND(100.0 * (current_count - prior_count) / GREATEST(prior_count, 1), 1) AS DOUBLE) AS pct_change
FROM counts WHERE current_count >= 3
ORDER BY pct_change DESC, skill_name LIMIT 5
"""

INSIGHT_REMOTE_SHARE_SQL = f"""
SELECT CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE work_mode = 'remote') / NULLIF(COUNT(*), 0), 1) AS DOUBLE)
       AS remote_share_pct
FROM fact_job_posting WHERE load_date = {_AS_OF}
"""

INSIGHT_MEDIAN_SALARY_SQL = f"""
SELECT experience_level, CAST(ROUND(median(salary_avg), 0) AS DOUBLE) AS median_salary
FROM fact_job_posting WHERE load_date = {_AS_OF} AND salary_avg IS NOT NULL
GROUP BY experience_level
"""
