"""Advice from the warehouse: which skill to learn next, and what a posting that states no pay is likely to pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide import config
from jobtide.session import materialize


def _skill_sets(bridge: DataFrame, dim_skill: DataFrame) -> DataFrame:
    """Each job's sorted distinct skill names."""
    links = bridge.select("job_id", "skill_id").distinct().join(dim_skill.select("skill_id", "skill_name"), "skill_id")
    return links.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))


def learning_path(fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame, known: list[str] | None = None) -> DataFrame:
    """The order to learn the remaining skills in: (step, skill_name, opened, open_total, median_salary).

    A posting is open to who holds all its skills.  Each step takes the skill
    that opens the most further postings, the first by name among equals.
    Postings are counted per distinct set of skills once; the steps, as many as
    there are skills, only read those counts.
    """
    spark = fact.sparkSession
    known = list(config.KNOWN_SKILLS if known is None else known)
    counted = fact.select("job_id", "salary_avg").join(_skill_sets(bridge, dim_skill), "job_id").groupBy("skills", "salary_avg").count()
    counted = materialize(counted, "salaries_by_skills")
    sets = materialize(counted.groupBy("skills").agg(F.sum("count").alias("postings")), "skill_sets")

    left = {r[0] for r in dim_skill.select("skill_name").distinct().collect()} - {*known}
    path: list[str] = []
    while left:
        held = F.array(*[F.lit(s) for s in known + path]).cast("array<string>")
        lacking = sets.select(F.array_except("skills", held).alias("lacking"), "postings").filter(F.size("lacking") == 1)
        gains = {r[0]: r[1] for r in lacking.groupBy(F.col("lacking")[0]).agg(F.sum("postings")).collect()}
        path.append(min(left, key=lambda s: (-gains.get(s, 0), s)))
        left.remove(path[-1])

    # A posting opens with the last of its skills; skills held from the start have place 0.
    order = F.array(*[F.lit(s) for s in path]).cast("array<string>")
    step = F.array_max(F.transform("skills", lambda s: F.array_position(order, s))).cast("int")
    opened = counted.groupBy(step.alias("step")).agg(
        F.sum("count").alias("opened"),
        F.percentile(F.when(F.col("salary_avg").isNotNull(), F.col("salary_avg").cast("double")), F.lit(0.5), F.col("count")).alias("median_salary"),
    )
    steps = spark.createDataFrame([(0, None), *enumerate(path, 1)], "step int, skill_name string").join(opened, "step", "left")
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each skill
    return (
        steps.withColumn("opened", F.coalesce("opened", F.lit(0)))
        .withColumn("open_total", F.sum("opened").over(so_far))
        .filter("step > 0")
        .select("step", "skill_name", "opened", "open_total", "median_salary")
    )


#: Models that estimates are made with: each leaves out one part of the known salaries, the last one none.
_PARTS = 4
#: A level's own median counts from this many known salaries on.
_LEAST_ROWS = 10
#: Known salaries at which half of a mode's, place's or skill's difference is believed.
_HALF_BELIEVED = 100.0


def _category(name: str) -> Column:
    """A text value as a key that also tells null from any text."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("-"))


def salary_estimates(fact: DataFrame, bridge: DataFrame, dim_skill: DataFrame) -> DataFrame:
    """What each posting is likely to pay: (job_id, salary_avg, estimated_salary).

    The estimate starts at the median of the posting's experience level.  How
    far known salaries of its work mode, then its location, then its skills lie
    from what was estimated so far is added, less so where few are known, and
    the middle of what is left over.

    Known salaries are those within plausible bounds.  They are dealt into
    parts, and a posting is estimated by a model that has not seen its part, so
    no salary enters its own estimate.  Unknown values add nothing.
    """
    low, high = config.SALARY_MIN_BOUND, config.SALARY_MAX_BOUND
    pay = F.col("salary_avg").cast("double")
    rows = (
        fact.select("job_id", "salary_avg", *[_category(c).alias(c) for c in ("experience_level", "work_mode", "location")])
        .join(_skill_sets(bridge, dim_skill), "job_id", "left")
        .withColumn("pay", F.when(pay.between(low, high), pay))
        .withColumn("model", F.when(F.col("pay").isNotNull(), F.pmod(F.xxhash64("job_id"), F.lit(_PARTS))).otherwise(_PARTS).cast("int"))
    )
    rows = materialize(rows, "postings")
    others = F.filter(F.sequence(F.lit(0), F.lit(_PARTS)), lambda m: m != F.col("model"))
    seen = rows.filter("pay IS NOT NULL").withColumn("model", F.explode(others))

    counted = seen.groupBy("model", "experience_level", "pay").count()
    overall = counted.groupBy("model").agg(F.percentile("pay", F.lit(0.5), F.col("count")).alias("middle"))
    levels = counted.groupBy("model", "experience_level").agg(F.percentile("pay", F.lit(0.5), F.col("count")).alias("own"), F.sum("count").alias("n"))
    levels = levels.filter(F.col("n") >= _LEAST_ROWS).drop("n")

    def started(some: DataFrame) -> DataFrame:
        both = some.join(overall, "model", "left").join(levels, ["model", "experience_level"], "left")
        return both.withColumn("estimate", F.coalesce("own", "middle", F.lit((low * high) ** 0.5))).drop("own", "middle")

    rows, seen = started(rows), started(seen)
    for feature in ("work_mode", "location", "skills"):
        values = F.explode("skills") if feature == "skills" else F.col(feature)
        off = seen.select("model", values.alias("value"), (F.col("pay") - F.col("estimate")).alias("off"))
        usual = seen.groupBy("model").agg(F.avg(F.col("pay") - F.col("estimate")).alias("usual"))
        # Salaries reach further up than down, so all values lie above the median on average; only differences count.
        gains = off.groupBy("model", "value").agg(F.avg("off").alias("off"), F.count(F.lit(1)).alias("n")).join(usual, "model")
        gains = gains.select("model", "value", ((F.col("off") - F.col("usual")) * F.col("n") / (F.col("n") + _HALF_BELIEVED)).alias("gain"))
        gains = materialize(gains, "gains")

        def improved(some: DataFrame) -> DataFrame:
            if feature != "skills":
                more = some.join(gains.withColumnRenamed("value", feature), ["model", feature], "left")
            else:
                each = some.select("job_id", "model", F.explode("skills").alias("value")).join(gains, ["model", "value"])
                more = some.join(each.groupBy("job_id", "model").agg(F.avg("gain").alias("gain")), ["job_id", "model"], "left")
            return more.withColumn("estimate", F.col("estimate") + F.coalesce("gain", F.lit(0.0))).drop("gain")

        rows, seen = improved(rows), improved(seen)
    # Move all estimates of a model so that as many known salaries lie above theirs as below.
    rest = seen.groupBy("model").agg(F.percentile_approx(F.col("pay") - F.col("estimate"), 0.5).alias("rest"))
    rows = rows.join(rest, "model", "left")
    estimate = F.col("estimate") + F.coalesce("rest", F.lit(0.0))
    bounded = F.least(F.greatest(estimate, F.lit(float(low))), F.lit(float(high)))
    return rows.select("job_id", "salary_avg", bounded.alias("estimated_salary"))
