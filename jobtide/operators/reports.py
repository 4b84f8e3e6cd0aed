"""Warehouse reports, trend snapshots and analytics over the star schema.

A posting's skills are its distinct (job_id, skill_id) links joined to the
fact and to the skill dimension; repeated links count once and links to
missing jobs or skills drop out.  Means and medians are computed exactly on
the stored decimals and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.numbers import cents, cents_rounded, cents_to_amount, median_cents, round_ratio
from jobtide.session import materialize


def posting_skills(fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, fact_cols: list[str]) -> DataFrame:
    """One row per (posting, skill): skill_name plus the chosen fact columns.

    The bridge is partitioned by job_id once; de-duplicating the links and
    joining the fact both reuse that partitioning, so the links shuffle once.
    """
    links = bridge.select("job_id", "skill_id").repartition("job_id").dropDuplicates(["job_id", "skill_id"])
    cols = ["job_id"] + [c for c in fact_cols if c != "job_id"]
    joined = links.join(fact.select(*cols), "job_id")
    return joined.join(dim_skill.select("skill_id", "skill_name"), "skill_id").drop("skill_id")


def _mean0(amount: str) -> tuple[Column, Column]:
    return F.sum(cents(F.col(amount))).alias("_sum_cents"), F.count(amount).alias("_n")


def _finish_mean(scale: int, name: str = "avg_salary") -> Column:
    return round_ratio(F.col("_sum_cents"), F.col("_n") * 100, scale).alias(name)


def skill_demand_daily(fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame) -> DataFrame:
    """Per load date and skill: postings, mean salary (0 dp) and remote postings."""
    rows = posting_skills(fact, bridge, dim_skill, ["load_date", "salary_avg", "work_mode"])
    agg = rows.groupBy("load_date", "skill_name").agg(
        F.count(F.lit(1)).alias("posting_count"),
        *_mean0("salary_avg"),
        F.count_if(F.col("work_mode") == "remote").alias("remote_count"),
    )
    return agg.select("load_date", "skill_name", "posting_count", _finish_mean(0), "remote_count")


def _salary_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    agg = rows.filter(F.col("salary_avg").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posting_count"),
        F.min("salary_avg").alias("_min"),
        F.max("salary_avg").alias("_max"),
        median_cents(F.col("salary_avg")).alias("_median_cents"),
        *_mean0("salary_avg"),
    )
    return agg


def salary_by_level_daily(fact: DataFrame) -> DataFrame:
    """Per load date and level, over salaried postings: count, min, median, mean, max (0 dp)."""
    agg = _salary_stats(fact, ["load_date", "experience_level"])
    return agg.select(
        "load_date",
        "experience_level",
        "posting_count",
        round_ratio(cents(F.col("_min")), F.lit(100), 0).alias("min_salary"),
        cents_rounded(F.col("_median_cents"), 0).alias("median_salary"),
        _finish_mean(0),
        round_ratio(cents(F.col("_max")), F.lit(100), 0).alias("max_salary"),
    )


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based dense position in a global sort order without gathering rows in one task.

    Rows are range-partitioned by the sort, numbered within each partition,
    and shifted by the row counts of the partitions before them (a table
    with one row per partition, broadcast).  The sorted rows are written with
    their partition's number first: a second computation may cut the ranges
    elsewhere, and the counts would not fit the rows.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "ordered")
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def top_hiring_companies(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Companies by postings over all time with mean salary (0 dp), last load date and rank."""
    rows = fact.join(dim_company.select("company_id", "company_name"), "company_id")
    agg = rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("open_postings"), *_mean0("salary_avg"), F.max("load_date").alias("last_seen")
    )
    out = agg.select("company_name", "open_postings", _finish_mean(0), "last_seen")
    return global_rank(out, [F.col("open_postings").desc(), F.col("company_name").asc()])


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def skill_weekly_snapshot(
    fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, trend: DataFrame, as_of: Column
) -> DataFrame:
    """Upsert the current week's per-skill count and mean salary (2 dp) into the trend table."""
    wk = week_start(as_of)
    rows = posting_skills(fact, bridge, dim_skill, ["load_date", "salary_avg"]).filter(
        (F.col("load_date") >= wk) & (F.col("load_date") <= as_of)
    )
    new = rows.groupBy("skill_name").agg(F.count(F.lit(1)).alias("posting_count"), *_mean0("salary_avg"))
    new = new.select(
        wk.alias("week_start"),
        "skill_name",
        F.col("posting_count").cast("int").alias("posting_count"),
        _finish_mean(2).cast("decimal(12,2)").alias("avg_salary"),
    )
    stored = trend.select("week_start", "skill_name", "posting_count", "avg_salary").dropDuplicates(
        ["week_start", "skill_name"]
    )
    kept = stored.join(new.select("week_start", "skill_name"), ["week_start", "skill_name"], "left_anti")
    return kept.unionByName(new)


def skill_momentum(trend: DataFrame) -> DataFrame:
    """Change and % change (1 dp) of each skill's postings against its previous stored week."""
    w = Window.partitionBy("skill_name").orderBy("week_start")
    base = trend.select("skill_name", "week_start", "posting_count").dropDuplicates(["skill_name", "week_start"])
    prev = F.lag("posting_count").over(w)
    out = base.withColumn("prev_count", prev)
    return out.select(
        "skill_name",
        "week_start",
        "posting_count",
        "prev_count",
        (F.col("posting_count") - F.col("prev_count")).alias("wow_change"),
        F.when(
            F.col("prev_count") != 0,
            round_ratio((F.col("posting_count").cast("long") - F.col("prev_count")) * 100, F.col("prev_count"), 1),
        ).alias("wow_pct_change"),
    )


def current_week_momentum(trend: DataFrame, as_of: Column, k: int = 10) -> DataFrame:
    """Top `k` skills by week-over-week % change in the week of `as_of` (nulls last, ties by name)."""
    return (
        skill_momentum(trend)
        .filter(F.col("week_start") == week_start(as_of))
        .orderBy(F.col("wow_pct_change").desc_nulls_last(), F.col("skill_name").asc())
        .limit(k)
    )


def top_skills(fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, k: int = 10) -> DataFrame:
    """The `k` skills with the most postings (ties by name)."""
    rows = posting_skills(fact, bridge, dim_skill, [])
    return (
        rows.groupBy("skill_name")
        .agg(F.count(F.lit(1)).alias("demand"))
        .orderBy(F.col("demand").desc(), F.col("skill_name").asc())
        .limit(k)
    )


def median_salary_by_level(fact: DataFrame) -> DataFrame:
    """Unrounded exact median salary and count per level, over salaried postings."""
    agg = _salary_stats(fact, ["experience_level"])
    return agg.select(
        "experience_level",
        cents_to_amount(F.col("_median_cents")).alias("median_salary"),
        F.col("posting_count").alias("postings"),
    )


def approx_median_salary_by_level(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median salary per level (rank error at most 1/accuracy) with exact counts."""
    rows = fact.filter(F.col("salary_avg").isNotNull())
    return rows.groupBy("experience_level").agg(
        F.percentile_approx(F.col("salary_avg").cast("double"), 0.5, accuracy).alias("median_salary"),
        F.count(F.lit(1)).alias("postings"),
    )


def highest_paying_skills(
    fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, k: int = 15, min_postings: int = 5
) -> DataFrame:
    """Top `k` skills by mean salary (0 dp) among skills with at least `min_postings` salaried postings."""
    rows = posting_skills(fact, bridge, dim_skill, ["salary_avg"]).filter(F.col("salary_avg").isNotNull())
    agg = rows.groupBy("skill_name").agg(F.count(F.lit(1)).alias("postings"), *_mean0("salary_avg"))
    return (
        agg.filter(F.col("postings") >= min_postings)
        .select("skill_name", _finish_mean(0), "postings")
        .orderBy(F.col("avg_salary").desc(), F.col("skill_name").asc())
        .limit(k)
    )


def work_mode_share(fact: DataFrame) -> DataFrame:
    """Postings and % share (1 dp) per work mode, NULL and unknown included."""
    counts = fact.groupBy("work_mode").agg(F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy())
    return counts.select("work_mode", "postings", round_ratio(F.col("postings") * 100, total, 1).alias("pct"))


def skill_cooccurrence(fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, k: int = 20) -> DataFrame:
    """Top `k` skill pairs (by name, a < b) appearing in the same posting.

    Postings are first counted per distinct skill set, and pairs are formed
    once per distinct set with that count as weight: the pair expansion is
    bounded by the number of distinct skill combinations, not by postings.
    """
    rows = posting_skills(fact, bridge, dim_skill, [])
    per_job = rows.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("s"))
    per_set = per_job.groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    pairs = per_set.select(
        "w",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("s")),
                    lambda i: F.transform(
                        F.slice("s", i + 1, F.size("s")),
                        lambda b: F.struct(F.element_at("s", i).alias("skill_a"), b.alias("skill_b")),
                    ),
                )
            )
        ).alias("p"),
    ).select("p.skill_a", "p.skill_b", "w")
    return (
        pairs.groupBy("skill_a", "skill_b")
        .agg(F.sum("w").alias("together"))
        .orderBy(F.col("together").desc(), "skill_a", "skill_b")
        .limit(k)
    )


def daily_load_volume(fact: DataFrame, days: int = 30) -> DataFrame:
    """Latest `days` load dates: jobs, distinct companies, mean skills per job (1 dp)."""
    agg = fact.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("jobs_loaded"),
        F.count_distinct("company_id").alias("companies"),
        F.sum("skill_count").alias("_s"),
        F.count("skill_count").alias("_n"),
    )
    return (
        agg.select(
            "load_date",
            "jobs_loaded",
            "companies",
            round_ratio(F.col("_s"), F.col("_n"), 1).alias("avg_skills_per_job"),
        )
        .orderBy(F.col("load_date").desc())
        .limit(days)
    )


def senior_hiring_companies(fact: DataFrame, dim_company: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` companies by senior postings (ties by name)."""
    senior = fact.filter(F.col("experience_level") == "senior").select("company_id")
    return (
        senior.join(dim_company.select("company_id", "company_name"), "company_id")
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("senior_roles"))
        .orderBy(F.col("senior_roles").desc(), F.col("company_name").asc())
        .limit(k)
    )


def running_job_total(fact: DataFrame) -> DataFrame:
    """Jobs per load date and the running total up to each date.

    The window runs over one row per distinct date, not over postings.
    """
    daily = fact.groupBy("load_date").agg(F.count(F.lit(1)).alias("jobs"))
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total", F.sum("jobs").over(w))


def work_mode_pivot(fact: DataFrame, modes: tuple[str, ...] = ("remote", "hybrid", "onsite", "unknown")) -> DataFrame:
    """Postings per load date with one column per work mode and `other` for the rest (NULL included)."""
    m = F.col("work_mode")
    return fact.groupBy("load_date").agg(
        *[F.count_if(m == mode).alias(mode) for mode in modes],
        F.count_if(m.isNull() | ~m.isin(*modes)).alias("other"),
    )


def load_freshness(fact: DataFrame, as_of: Column, max_age_days: int = 1) -> DataFrame:
    """Newest load date, its age in days at `as_of`, and whether it is stale."""
    latest = fact.agg(F.max("load_date").alias("latest_load_date"))
    age = F.datediff(as_of, F.col("latest_load_date"))
    return latest.select("latest_load_date", age.alias("age_days"), (age > max_age_days).alias("stale"))


# Reference SQL (DuckDB dialect) stating what each report returns, over the
# warehouse tables registered as views under their names.  Tests compare
# the Spark reports with these.

_POSTING_SKILLS_SQL = """
    SELECT DISTINCT b.job_id, b.skill_id FROM bridge_job_skill b
"""

TOP_SKILLS_SQL = f"""
WITH links AS ({_POSTING_SKILLS_SQL})
SELECT s.skill_name, COUNT(*) AS demand
FROM links l JOIN fact_job_posting f ON f.job_id = l.job_id JOIN dim_skill s ON s.skill_id = l.skill_id
GROUP BY s.skill_name ORDER BY demand DESC, s.skill_name LIMIT 10
"""

MEDIAN_SALARY_BY_LEVEL_SQL = """
SELECT experience_level, CAST(median(salary_avg) AS DOUBLE) AS median_salary, COUNT(*) AS postings
FROM fact_job_posting WHERE salary_avg IS NOT NULL GROUP BY experience_level
"""

HIGHEST_PAYING_SKILLS_SQL = f"""
WITH links AS ({_POSTING_SKILLS_SQL})
SELECT s.skill_name, CAST(ROUND(AVG(f.salary_avg), 0) AS DOUBLE) AS avg_salary, COUNT(*) AS postings
FROM links l JOIN fact_job_posting f ON f.job_id = l.job_id JOIN dim_skill s ON s.skill_id = l.skill_id
WHERE f.salary_avg IS NOT NULL
GROUP BY s.skill_name HAVING COUNT(*) >= 5
ORDER BY avg_salary DESC, s.skill_name LIMIT 15
"""

WORK_MODE_SHARE_SQL = """
SELECT work_mode, COUNT(*) AS postings,
       CAST(ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 1) AS DOUBLE) AS pct
FROM fact_job_posting GROUP BY work_mode
"""

SKILL_COOCCURRENCE_SQL = f"""
WITH links AS ({_POSTING_SKILLS_SQL}),
named AS (
    SELECT l.job_id, s.skill_name FROM links l
    JOIN fact_job_posting f ON f.job_id = l.job_id JOIN dim_skill s ON s.skill_id = l.skill_id
)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, COUNT(DISTINCT a.job_id) AS together
FROM named a JOIN named b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY 1, 2 ORDER BY together DESC, skill_a, skill_b LIMIT 20
"""

DAILY_LOAD_VOLUME_SQL = """
SELECT load_date, COUNT(*) AS jobs_loaded, COUNT(DISTINCT company_id) AS companies,
       CAST(ROUND(AVG(skill_count), 1) AS DOUBLE) AS avg_skills_per_job
FROM fact_job_posting GROUP BY load_date ORDER BY load_date DESC LIMIT 30
"""

SENIOR_HIRING_COMPANIES_SQL = """
SELECT c.company_name, COUNT(*) AS senior_roles
FROM fact_job_posting f JOIN dim_company c ON c.company_id = f.company_id
WHERE f.experience_level = 'senior'
GROUP BY c.company_name ORDER BY senior_roles DESC, c.company_name LIMIT 10
"""

RUNNING_JOB_TOTAL_SQL = """
SELECT load_date, jobs, SUM(jobs) OVER (ORDER BY load_date) AS running_total
FROM (SELECT load_date, COUNT(*) AS jobs FROM fact_job_posting GROUP BY load_date)
"""

WORK_MODE_PIVOT_SQL = """
SELECT load_date,
       COUNT(*) FILTER (WHERE work_mode = 'remote') AS remote,
       COUNT(*) FILTER (WHERE work_mode = 'hybrid') AS hybrid,
       COUNT(*) FILTER (WHERE work_mode = 'onsite') AS onsite,
       COUNT(*) FILTER (WHERE work_mode = 'unknown') AS unknown,
       COUNT(*) FILTER (WHERE work_mode IS NULL OR work_mode NOT IN ('remote', 'hybrid', 'onsite', 'unknown')) AS other
FROM fact_job_posting GROUP BY load_date
"""

LOAD_FRESHNESS_SQL = """
SELECT MAX(load_date) AS latest_load_date,
       CAST(date_diff('day', MAX(load_date), (SELECT MAX(load_date) FROM fact_job_posting)) AS INTEGER) AS age_days,
       date_diff('day', MAX(load_date), (SELECT MAX(load_date) FROM fact_job_posting)) > 1 AS stale
FROM fact_job_posting
"""

SKILL_DEMAND_DAILY_SQL = f"""
WITH links AS ({_POSTING_SKILLS_SQL})
SELECT f.load_date, s.skill_name, COUNT(*) AS posting_count,
       CAST(ROUND(AVG(f.salary_avg), 0) AS DOUBLE) AS avg_salary,
       COUNT(*) FILTER (WHERE f.work_mode = 'remote') AS remote_count
FROM links l JOIN fact_job_posting f ON f.job_id = l.job_id JOIN dim_skill s ON s.skill_id = l.skill_id
GROUP BY f.load_date, s.skill_name
"""

SALARY_BY_LEVEL_DAILY_SQL = """
SELECT load_date, experience_level, COUNT(*) AS posting_count,
       CAST(ROUND(MIN(salary_avg), 0) AS DOUBLE) AS min_salary,
       CAST(ROUND(median(salary_avg), 0) AS DOUBLE) AS median_salary,
       CAST(ROUND(AVG(salary_avg), 0) AS DOUBLE) AS avg_salary,
       CAST(ROUND(MAX(salary_avg), 0) AS DOUBLE) AS max_salary
FROM fact_job_posting WHERE salary_avg IS NOT NULL
GROUP BY load_date, experience_level
"""

TOP_HIRING_COMPANIES_SQL = """
SELECT c.company_name, COUNT(*) AS open_postings,
       CAST(ROUND(AVG(f.salary_avg), 0) AS DOUBLE) AS avg_salary, MAX(f.load_date) AS last_seen,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, c.company_name) AS INTEGER) AS rank
FROM fact_job_posting f JOIN dim_company c ON c.company_id = f.company_id
GROUP BY c.company_name
"""

SKILL_MOMENTUM_SQL = """
SELECT skill_name, week_start, posting_count,
       LAG(posting_count) OVER w AS prev_count,
       posting_count - LAG(posting_count) OVER w AS wow_change,
       CAST(ROUND(100.0 * (posting_count - LAG(posting_count) OVER w) / NULLIF(LAG(posting_count) OVER w, 0), 1)
            AS DOUBLE) AS wow_pct_change
FROM (SELECT DISTINCT skill_name, week_start, posting_count FROM trend_skill_weekly)
WINDOW w AS (PARTITION BY skill_name ORDER BY week_start)
"""

CURRENT_WEEK_MOMENTUM_SQL = f"""
SELECT * FROM ({SKILL_MOMENTUM_SQL})
WHERE week_start = date_trunc('week', (SELECT MAX(load_date) FROM fact_job_posting))::DATE
ORDER BY wow_pct_change DESC NULLS LAST, skill_name LIMIT 10
"""

SKILL_WEEKLY_SNAPSHOT_SQL = f"""
WITH params AS (SELECT MAX(load_date) AS d, date_trunc('week', MAX(load_date))::DATE AS w FROM fact_job_posting),
links AS ({_POSTING_SKILLS_SQL}),
fresh AS (
    SELECT (SELECT w FROM params) AS week_start, s.skill_name, CAST(COUNT(*) AS INTEGER) AS posting_count,
           CAST(ROUND(AVG(f.salary_avg), 2) AS DECIMAL(12,2)) AS avg_salary
    FROM links l JOIN fact_job_posting f ON f.job_id = l.job_id JOIN dim_skill s ON s.skill_id = l.skill_id
    WHERE f.load_date >= (SELECT w FROM params) AND f.load_date <= (SELECT d FROM params)
    GROUP BY s.skill_name
)
SELECT week_start, skill_name, posting_count, avg_salary FROM fresh
UNION ALL
SELECT DISTINCT t.week_start, t.skill_name, t.posting_count, t.avg_salary FROM trend_skill_weekly t
WHERE NOT EXISTS (SELECT 1 FROM fresh n WHERE n.week_start = t.week_start AND n.skill_name = t.skill_name)
"""
