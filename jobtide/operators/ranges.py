"""Pay and hiring companies for any range of load dates, from one small summary per day.

Medians and numbers of distinct companies can't be added up over days, but
sketches of them can.  Each load date and experience level keeps a quantile
sketch of its salaries and a distinct-count sketch of its companies; a range
merges the sketches of its days and never reads the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a quantile sketch: the median's rank is then well within one percent.
QUANTILE_SIZE = 1_000
#: Size of a distinct-count sketch, as a power of two: numbers are then within about one percent.
DISTINCT_BITS = 14


def daily_summaries(fact: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """One summary per load date and level: (load_date, experience_level, postings, companies, salaries).

    With `days` (load_date), only those are summed up, and a day without
    postings gets one row that says so.
    """
    rows = fact.select("load_date", "experience_level", "company_id", F.col("salary_avg").cast("double").alias("pay"))
    if days is not None:
        rows = days.select("load_date").distinct().join(rows, "load_date", "left")
    return rows.groupBy("load_date", "experience_level").agg(
        F.count("company_id").alias("postings"),
        F.hll_sketch_agg("company_id", F.lit(DISTINCT_BITS)).alias("companies"),
        F.kll_sketch_agg_double("pay", F.lit(QUANTILE_SIZE)).alias("salaries"),
    )


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The load dates on which two versions of the fact differ in what the summaries hold."""
    def marks(fact: DataFrame, name: str) -> DataFrame:
        row = F.xxhash64("job_id", "experience_level", "company_id", "salary_avg")
        return fact.groupBy("load_date").agg(F.struct(F.count(F.lit(1)), F.bit_xor(row)).alias(name))

    both = marks(before, "old").join(marks(after, "new"), "load_date", "full_outer")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select("load_date")


def usual_ranges(summaries: DataFrame) -> DataFrame:
    """The 7, 30 and 90 days that end on each load date."""
    days = summaries.filter("postings > 0").select(F.col("load_date").alias("last_day")).distinct()
    lengths = F.explode(F.array(*[F.lit(n) for n in (7, 30, 90)]))
    return days.select("last_day", lengths.alias("days")).select(F.expr("date_sub(last_day, days - 1)").alias("first_day"), "last_day")


def market_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range (first_day, last_day) and level: (postings, companies, median_salary).

    Both days belong to the range; equal ranges count once.  The median is one
    of the salaries, null if none is known.
    """
    days = ranges.select("first_day", "last_day").distinct().filter("first_day <= last_day")
    days = days.withColumn("load_date", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries.filter("postings > 0"), "load_date").groupBy("first_day", "last_day", "experience_level").agg(
        F.sum("postings").alias("postings"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies"),
        F.kll_merge_agg_double("salaries").alias("salaries"),
    )
    known = F.kll_sketch_get_n_double("salaries") > 0
    median = F.when(known, F.kll_sketch_get_quantile_double("salaries", F.lit(0.5)))
    return merged.withColumn("median_salary", median).drop("salaries")
