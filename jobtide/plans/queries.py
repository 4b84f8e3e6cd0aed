"""Ready-to-run queries over a data folder holding the pipeline's tables.

Each function takes a SparkSession and the folder holding the tables
(`raw_envelopes.parquet`, `fact_job_posting.parquet`, ...) and returns a
DataFrame.  Parameters default to the data's own "now": the newest load date
of the warehouse, the newest landing time of a lake zone.  Pass them
explicitly to query another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import config
from jobtide.operators import enrich, insight, lakequeries, normalise, quality, reports
from jobtide.operators import advice
from jobtide.session import materialize, scalar, use_utc
from jobtide.sources import lake

# ---------------------------------------------------------------- parameters


def latest_load_date(spark: SparkSession, root: str) -> dt.date:
    """Newest load_date in the fact table: the warehouse's current day."""
    return scalar(lake.read_table(spark, root, "fact_job_posting").agg(F.max("load_date")))


def latest_landing(spark: SparkSession, root: str, table: str) -> dt.datetime:
    """Newest landed_at of a lake zone: the zone's current time."""
    return scalar(lake.read_table(spark, root, table).agg(F.max("landed_at")))


def latest_key_date(spark: SparkSession, root: str, table: str) -> dt.date:
    """Newest year/month/day found in a zone's object keys."""
    keys = lake.read_table(spark, root, table).select("object_key")
    y, m, d = lake.key_date_parts(F.col("object_key"))
    return scalar(keys.select(F.max(F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))))


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _date(value) -> Column:
    return F.lit(value).cast("date")


# ---------------------------------------------------------------- lake inputs


def raw_objects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return lake.zone_objects(spark, root, "raw")


def raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """Normalised raw records with fingerprint and clock."""
    return normalise.with_fingerprint(normalise.normalise_postings(normalise.raw_records(raw_objects(spark, root))))


def feature_records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return enrich.curated_records(lake.zone_objects(spark, root, "features"))


def processed_records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return enrich.curated_records(lake.zone_objects(spark, root, "processed"))


def warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    names = ("fact_job_posting", "bridge_job_skill", "dim_skill", "dim_company", "trend_skill_weekly")
    return {n: lake.read_table(spark, root, n) for n in names}


# ---------------------------------------------------------------- scans and normalisation


def raw_scan(spark: SparkSession, root: str) -> DataFrame:
    """Raw objects flattened to one row per record with the envelope's fields."""
    return normalise.raw_scan(raw_objects(spark, root))


def clean_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Stripped id, title, company and location of every raw record; blanks become NULL."""
    return normalise.clean_text_columns(normalise.raw_records(raw_objects(spark, root)))


def normalise_postings(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of either feed shape mapped onto the 15 canonical posting columns."""
    cols = ["object_key", "position"] + config.CANONICAL_COLUMNS
    return normalise.normalise_postings(normalise.raw_records(raw_objects(spark, root))).select(*cols)


def salary_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and midpoint pay derived from each raw record's salary text."""
    return normalise.salary_ranges(normalise.normalise_postings(normalise.raw_records(raw_objects(spark, root))))


def posted_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each raw record's posting date brought to ISO text."""
    return normalise.posted_dates(normalise.raw_records(raw_objects(spark, root)))


def posting_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Case-insensitive fingerprint of every processed posting, from its values as stored."""
    from jobtide.functions import jsonvalues as jv
    from jobtide.functions.text import fingerprint

    recs = processed_records(spark, root)
    keys = ["title", "company", "location", "job_id"]
    staged = jv.with_fields(recs.select("object_key", "position", "record"), "record", keys)
    texts = [jv.python_text(f"_v_{k}") for k in keys]
    return staged.select("object_key", "position", fingerprint(*texts).alias("fingerprint"))


def curated_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per feature object: whether its body parsed, its declared and actual record counts, its run time."""
    use_utc(spark)
    objs = lake.zone_objects(spark, root, "features")
    recs = F.try_variant_get(F.col("envelope.records"), "$", "array<variant>")
    return objs.select(
        "object_key",
        (~F.col("parsed")).alias("corrupt"),
        F.when(F.col("parsed"), lake.envelope_int("count")).alias("declared_count"),
        F.when(F.col("parsed"), F.size(recs)).cast("int").alias("record_count"),
        F.when(F.col("parsed"), lake.envelope_text("feature_extracted_at")).alias("extracted_at"),
    )


# ---------------------------------------------------------------- dedup


# ---------------------------------------------------------------- tagging


def _typed_processed(spark: SparkSession, root: str) -> DataFrame:
    return enrich.typed_canonical(processed_records(spark, root), ["object_key", "landed_at", "position"])


def search_text(spark: SparkSession, root: str) -> DataFrame:
    """The lower-cased text that tagging searches, per processed posting."""
    return enrich.with_search_text(_typed_processed(spark, root)).select("object_key", "position", "search_text")


def enrich_postings(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Processed postings with skills, skill count, level, mode and extraction time added."""
    run_ts = run_ts or latest_landing(spark, root, "processed_envelopes")
    tagged = enrich.enrich_postings(_typed_processed(spark, root), _ts(run_ts))
    return tagged.select("object_key", "position", *config.CANONICAL_COLUMNS, *config.FEATURE_COLUMNS)


# ---------------------------------------------------------------- data quality


def _validated(spark: SparkSession, root: str, as_of: dt.datetime | None) -> DataFrame:
    as_of = as_of or latest_landing(spark, root, "feature_envelopes")
    return quality.validate(feature_records(spark, root), _ts(as_of))


def dq_required(spark: SparkSession, root: str) -> DataFrame:
    """Missing-field problems of each feature record."""
    recs = quality.with_contract_values(feature_records(spark, root))
    return recs.select("object_key", "position", quality.required_problems().alias("problems"))


def dq_types(spark: SparkSession, root: str) -> DataFrame:
    """Wrong-JSON-type problems of each feature record."""
    recs = quality.with_contract_values(feature_records(spark, root))
    return recs.select("object_key", "position", quality.type_problems().alias("problems"))


def dq_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Salary range flags of each feature record."""
    recs = quality.with_contract_values(feature_records(spark, root))
    flags = quality.range_flags()
    return recs.select("object_key", "position", *[v.alias(k) for k, v in flags.items()])


def dq_freshness(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Whether each feature record's posting date is fresh at `as_of`."""
    as_of = as_of or latest_landing(spark, root, "feature_envelopes")
    recs = quality.with_contract_values(feature_records(spark, root))
    return recs.select("object_key", "position", quality.freshness(_ts(as_of)).alias("fresh"))


def dq_split(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Every feature record with its problems, validity and staleness warning."""
    return _validated(spark, root, as_of).select("object_key", "position", "job_id", "problems", "valid", "warned")


def checked_features(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """All validated feature records, and the report on their batches; the zone is parsed once for both."""
    use_utc(spark)
    as_of = as_of or latest_landing(spark, root, "feature_envelopes")
    objs = materialize(lake.zone_objects(spark, root, "features"), "objects")
    validated = materialize(quality.validate(enrich.curated_records(objs), _ts(as_of)), "validated")
    return validated, quality.batch_report(objs, validated)


def dq_report(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Validation summary per feature batch."""
    return checked_features(spark, root, as_of)[1]


def dq_gate(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Valid records of batches whose pass rate reaches the threshold."""
    validated, report = checked_features(spark, root, as_of)
    return quality.gated_records(validated, quality.gate(report)).select("object_key", "position", "job_id")


# ---------------------------------------------------------------- loading


# ---------------------------------------------------------------- reports


def skill_demand_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per load date and skill: postings, mean salary and remote postings."""
    t = warehouse_tables(spark, root)
    return reports.skill_demand_daily(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"])


def salary_by_level_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per load date and level: salary count, min, median, mean and max."""
    return reports.salary_by_level_daily(warehouse_tables(spark, root)["fact_job_posting"])


def top_hiring_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies ranked by postings over all time."""
    t = warehouse_tables(spark, root)
    return reports.top_hiring_companies(t["fact_job_posting"], t["dim_company"])


def skill_weekly_snapshot(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The weekly trend table after upserting this week's per-skill figures."""
    as_of = as_of or latest_load_date(spark, root)
    t = warehouse_tables(spark, root)
    return reports.skill_weekly_snapshot(
        t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"], t["trend_skill_weekly"], _date(as_of)
    )


def skill_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change per skill against its previous stored week."""
    return reports.skill_momentum(warehouse_tables(spark, root)["trend_skill_weekly"])


def current_week_momentum(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The ten fastest-moving skills of the current week."""
    as_of = as_of or latest_load_date(spark, root)
    return reports.current_week_momentum(warehouse_tables(spark, root)["trend_skill_weekly"], _date(as_of))


def top_skills(spark: SparkSession, root: str) -> DataFrame:
    """The ten most demanded skills."""
    t = warehouse_tables(spark, root)
    return reports.top_skills(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"])


def median_salary_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Exact median salary per experience level."""
    return reports.median_salary_by_level(warehouse_tables(spark, root)["fact_job_posting"])


def approx_median_salary_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median salary per experience level, for very large facts."""
    return reports.approx_median_salary_by_level(warehouse_tables(spark, root)["fact_job_posting"])


def highest_paying_skills(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen best-paid skills with at least five salaried postings."""
    t = warehouse_tables(spark, root)
    return reports.highest_paying_skills(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"])


def work_mode_share(spark: SparkSession, root: str) -> DataFrame:
    """Postings and share per work mode."""
    return reports.work_mode_share(warehouse_tables(spark, root)["fact_job_posting"])


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """The twenty skill pairs most often asked for together."""
    t = warehouse_tables(spark, root)
    return reports.skill_cooccurrence(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"])


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    """Jobs, companies and mean skills per job for the latest thirty load dates."""
    return reports.daily_load_volume(warehouse_tables(spark, root)["fact_job_posting"])


def senior_hiring_companies(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies with most senior postings."""
    t = warehouse_tables(spark, root)
    return reports.senior_hiring_companies(t["fact_job_posting"], t["dim_company"])


def running_job_total(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per load date with the running total."""
    return reports.running_job_total(warehouse_tables(spark, root)["fact_job_posting"])


def work_mode_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Postings per load date with a column per work mode."""
    return reports.work_mode_pivot(warehouse_tables(spark, root)["fact_job_posting"])


def load_freshness(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Age of the newest load, to check the warehouse is current."""
    as_of = as_of or latest_load_date(spark, root)
    return reports.load_freshness(warehouse_tables(spark, root)["fact_job_posting"], _date(as_of))


# ---------------------------------------------------------------- lake queries


def lake_top_skills_month(
    spark: SparkSession, root: str, year: str | None = None, month: str | None = None
) -> DataFrame:
    """The ten skills most often tagged in one month of the feature zone."""
    if year is None or month is None:
        last = latest_key_date(spark, root, "feature_envelopes")
        year, month = f"{last.year:04d}", f"{last.month:02d}"
    use_utc(spark)
    objs = lake.read_table(spark, root, "feature_envelopes").filter(lakequeries.month_filter("features", year, month))
    objs = lake.parse_bodies(lake.first_announcements(objs), "features")
    rows = lakequeries.feature_lake_rows(enrich.curated_records(objs))
    return lakequeries.top_skills_month(rows)


def _feature_lake_rows(spark: SparkSession, root: str) -> DataFrame:
    return lakequeries.feature_lake_rows(feature_records(spark, root))


def lake_salary_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary and rows per experience level over the feature zone."""
    return lakequeries.salary_by_level(_feature_lake_rows(spark, root))


def lake_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows and distinct companies per partition day."""
    return lakequeries.daily_volume(lakequeries.processed_company(processed_records(spark, root)))


def lake_work_modes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per work mode over the feature zone."""
    return lakequeries.work_modes(_feature_lake_rows(spark, root))


def lake_partition_scan(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Feature records of the days from `from_date` to `to_date`, reading only those days' objects."""
    if to_date is None:
        to_date = latest_key_date(spark, root, "feature_envelopes")
    if from_date is None:
        from_date = to_date - dt.timedelta(days=6)
    use_utc(spark)
    objs = lake.read_table(spark, root, "feature_envelopes").filter(
        lakequeries.key_range_filter("features", from_date, to_date)
    )
    objs = lake.parse_bodies(lake.first_announcements(objs), "features")
    rows = lakequeries.feature_lake_rows(enrich.curated_records(objs))
    key_day = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "yyyy-MM-dd")
    return rows.filter(key_day.between(_date(from_date), _date(to_date))).select(
        "object_key", "position", "job_id", "company", "experience_level", "work_mode", "skills", "salary_avg",
        "year", "month", "day",
    )


# ---------------------------------------------------------------- insight


def _days(spark: SparkSession, as_of) -> DataFrame:
    return spark.range(1).select(_date(as_of).alias("insight_date"))


def _since(fact: DataFrame, from_date, to_date) -> DataFrame:
    """Postings that insights of a range of days can count: loaded in it or in the two weeks before."""
    return fact.filter(F.col("load_date").between(F.date_sub(_date(from_date), 14), _date(to_date)))


def insight_top_skills(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The five skills with most postings loaded on the insight day."""
    as_of = as_of or latest_load_date(spark, root)
    t = warehouse_tables(spark, root)
    top = insight.top_skills_by_day(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"], _days(spark, as_of))
    return top.select("skill_name", "demand")


def insight_rising_skills(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The five fastest-growing skills against the prior week."""
    as_of = as_of or latest_load_date(spark, root)
    t = warehouse_tables(spark, root)
    fact = _since(t["fact_job_posting"], as_of, as_of)
    r = insight.rising_skills_by_day(fact, t["bridge_job_skill"], t["dim_skill"], _days(spark, as_of))
    return r.select("skill_name", "current_count", "prior_count", "pct_change")


def insight_remote_share(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Remote share of the insight day's postings."""
    as_of = as_of or latest_load_date(spark, root)
    fact = warehouse_tables(spark, root)["fact_job_posting"]
    return insight.remote_share_by_day(fact, _days(spark, as_of)).select("remote_share_pct")


def insight_median_salary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Median salary per level for postings loaded on the insight day."""
    as_of = as_of or latest_load_date(spark, root)
    fact = warehouse_tables(spark, root)["fact_job_posting"]
    return insight.median_salary_by_day(fact, _days(spark, as_of)).select("experience_level", "median_salary")


def insight_payload(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The day's insight document."""
    as_of = as_of or latest_load_date(spark, root)
    t = warehouse_tables(spark, root)
    from jobtide.functions.dates import iso_utc_text

    return insight.payload(
        _since(t["fact_job_posting"], as_of, as_of),
        t["bridge_job_skill"],
        t["dim_skill"],
        _days(spark, as_of),
        iso_utc_text(F.current_timestamp()),
    )


def insight_headline(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The day's one-line headline."""
    doc = insight_payload(spark, root, as_of)
    return doc.select("insight_date", insight.headline(doc).alias("headline"))


def insight_rows(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Insight rows (date, headline, JSON payload, generated_at) for each day of a range."""
    if to_date is None:
        to_date = latest_load_date(spark, root)
    if from_date is None:
        from_date = to_date - dt.timedelta(days=6)
    t = warehouse_tables(spark, root)
    days = spark.range(1).select(F.explode(F.sequence(_date(from_date), _date(to_date))).alias("insight_date"))
    fact, bridge, dim_skill = _since(t["fact_job_posting"], from_date, to_date), t["bridge_job_skill"], t["dim_skill"]
    return insight.insight_rows(fact, bridge, dim_skill, days, F.current_timestamp())


# ---------------------------------------------------------------- run metrics and logs


# ---------------------------------------------------------------- upkeep


# ---------------------------------------------------------------- on call, and advice


def learning_path(spark: SparkSession, root: str, known: list[str] | None = None) -> DataFrame:
    """In which order to learn further skills, so that each opens the most additional postings."""
    t = warehouse_tables(spark, root)
    return advice.learning_path(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"], known)


def salary_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Every posting's likely pay, learned from the postings that state theirs."""
    t = warehouse_tables(spark, root)
    return advice.salary_estimates(t["fact_job_posting"], t["bridge_job_skill"], t["dim_skill"])
