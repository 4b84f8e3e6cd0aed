"""Data-quality checks on feature records and the batch gate in front of the warehouse.

Each record gets a `problems` array (errors) and a freshness flag
(warning).  A batch is one source object; its records all come from one
JSON body, so per-batch aggregates are bounded by the size of that body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import config
from jobtide.functions import jsonvalues as jv
from jobtide.functions.dates import days_between, iso_timestamp, once


def with_contract_values(records: DataFrame, contract: list[tuple[str, str, bool]] | None = None) -> DataFrame:
    """Add `_v_<field>`, `_v_<field>_kind` and `_t_<field>` (Python text) for each contract field."""
    contract = contract or config.DQ_CONTRACT
    names = [name for name, _, _ in contract]
    staged = jv.with_fields(records, "record", names)
    return staged.selectExpr("*", *[f"{jv.python_text_sql(f'_v_{n}', f'_v_{n}_kind')} AS _t_{n}" for n in names])


def _missing(name: str) -> Column:
    v, k = F.col(f"_v_{name}"), F.col(f"_v_{name}_kind")
    return v.isNull() | (k == "null") | ((k == "str") & (F.col(f"_t_{name}") == ""))


def _is_number(name: str) -> Column:
    return F.coalesce(F.col(f"_v_{name}_kind").isin("int", "float"), F.lit(False))


def required_problems(contract: list[tuple[str, str, bool]] | None = None) -> Column:
    """`missing required field 'NAME'` for each required field that is absent, null or ""."""
    contract = contract or config.DQ_CONTRACT
    checks = [F.when(_missing(n), F.lit(f"missing required field '{n}'")) for n, _, req in contract if req]
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def type_problems(contract: list[tuple[str, str, bool]] | None = None) -> Column:
    """`field 'NAME' expected T, got U` for each present, non-null value of the wrong JSON type.

    A required field that is missing is reported by `required_problems` only.
    """
    contract = contract or config.DQ_CONTRACT
    checks = []
    for n, expected, req in contract:
        k = F.col(f"_v_{n}_kind")
        ok_kinds = ["str"] if expected == "str" else ["int", "float"]
        wrong = F.col(f"_v_{n}").isNotNull() & (k != "null") & ~k.isin(*ok_kinds)
        if req:
            wrong = wrong & ~_missing(n)
        checks.append(F.when(wrong, F.concat(F.lit(f"field '{n}' expected {expected}, got "), k)))
    return F.array_compact(F.array(*checks))


def field_problems(contract: list[tuple[str, str, bool]] | None = None) -> Column:
    """Missing-field and type problems, one at most per field, in the order of the contract."""
    contract = contract or config.DQ_CONTRACT
    each = [F.concat(required_problems([field]), type_problems([field])) for field in contract]
    return F.concat(*each)


def range_flags(low: float = config.SALARY_MIN_BOUND, high: float = config.SALARY_MAX_BOUND) -> dict[str, Column]:
    """Boolean range checks over the JSON-number salary fields (other values pass)."""
    def num(n: str) -> Column:
        return F.try_variant_get(F.col(f"_v_{n}"), "$", "double")

    def out(n: str) -> Column:
        return _is_number(n) & ~num(n).between(low, high)

    return {
        "min_gt_max": _is_number("salary_min") & _is_number("salary_max") & (num("salary_min") > num("salary_max")),
        "min_out": out("salary_min"),
        "avg_out": out("salary_avg"),
        "max_out": out("salary_max"),
    }


def range_problems(low: float = config.SALARY_MIN_BOUND, high: float = config.SALARY_MAX_BOUND) -> Column:
    """Messages for min > max and for salaries outside the plausible bounds, numbers as Python prints them."""
    flags = range_flags(low, high)
    msgs = [
        F.when(
            flags["min_gt_max"],
            F.format_string(
                "salary_min (%s) greater than salary_max (%s)", F.col("_t_salary_min"), F.col("_t_salary_max")
            ),
        )
    ]
    for label, flag in (("salary_min", "min_out"), ("salary_avg", "avg_out"), ("salary_max", "max_out")):
        text = F.format_string(f"{label} (%s) outside plausible bounds", F.col(f"_t_{label}"))
        msgs.append(F.when(flags[flag], text))
    return F.array_compact(F.array(*msgs))


def freshness(as_of: Column, max_age_days: int = config.FRESHNESS_MAX_AGE_DAYS) -> Column:
    """True when posted_at is falsy, or ISO text at most `max_age_days` whole days before `as_of` (not after it)."""
    age = days_between(iso_timestamp(F.col("_t_posted_at")), as_of)
    recent = once(age, lambda days: F.coalesce(days.between(0, max_age_days), F.lit(False)))
    return F.when(~jv.is_truthy("_v_posted_at"), True).otherwise(recent)


def validate(records: DataFrame, as_of: Column, contract: list[tuple[str, str, bool]] | None = None) -> DataFrame:
    """Annotate feature records: job_id, problems, valid, fresh and warned.

    `records` has object_key, position and record (VARIANT), plus any other
    columns, which are kept.
    """
    staged = with_contract_values(records, contract)
    staged = staged.withColumns(
        {
            "problems": F.concat(field_problems(contract), range_problems()),
            "fresh": freshness(as_of),
        }
    )
    staged = staged.withColumns(
        {
            "job_id": F.col("_t_job_id"),
            "valid": F.size("problems") == 0,
        }
    ).withColumn("warned", F.when(F.col("valid"), ~F.col("fresh")))
    return staged.drop(*[c for c in staged.columns if c.startswith("_v_") or c.startswith("_t_")])


_ERRORS = "array<struct<index:int,job_id:string,problems:array<string>>>"
_WARNINGS = "array<struct<index:int,job_id:string>>"


def batch_report(objects: DataFrame, validated: DataFrame, sample: int = config.DQ_REPORT_SAMPLE) -> DataFrame:
    """One report row per parsed batch: totals, pass rate, error and warning counts and samples."""
    totals = objects.filter("parsed").select(
        "object_key",
        F.coalesce(F.size(F.try_variant_get(F.col("envelope.records"), "$", "array<variant>")), F.lit(0))
        .cast("int")
        .alias("total"),
    )
    return report_of(totals, validated, sample)


def report_of(totals: DataFrame, validated: DataFrame, sample: int = config.DQ_REPORT_SAMPLE) -> DataFrame:
    """The report of batches whose sizes are known: `totals` has one row (object_key, total) for each."""
    err = F.struct(F.col("position").alias("index"), F.col("job_id"), F.col("problems"))
    warn = F.struct(F.col("position").alias("index"), F.col("job_id"))
    stats = validated.groupBy("object_key").agg(
        F.count_if("valid").cast("int").alias("valid"),
        F.count_if("warned").cast("int").alias("warning_count"),
        F.array_sort(F.collect_list(F.when(~F.col("valid"), err))).alias("_errors"),
        F.array_sort(F.collect_list(F.when(F.col("warned"), warn))).alias("_warnings"),
    )
    rep = totals.join(stats, "object_key", "left").select(
        "object_key",
        "total",
        F.coalesce("valid", F.lit(0)).alias("valid"),
        F.coalesce("warning_count", F.lit(0)).alias("warning_count"),
        F.coalesce(F.slice("_errors", 1, sample), F.array().cast(_ERRORS)).alias("errors"),
        F.coalesce(F.slice("_warnings", 1, sample), F.array().cast(_WARNINGS)).alias("warnings"),
    )
    return rep.select(
        "object_key",
        "total",
        "valid",
        (F.col("total") - F.col("valid")).alias("invalid"),
        F.when(F.col("total") == 0, 1.0).otherwise(F.bround(F.col("valid") / F.col("total"), 4)).alias("pass_rate"),
        (F.col("total") - F.col("valid")).alias("error_count"),
        "warning_count",
        "errors",
        "warnings",
    )


def gate(report: DataFrame, threshold: float = config.PASS_RATE_THRESHOLD) -> DataFrame:
    """Pass/reject verdict per batch: (object_key, pass_rate, passed)."""
    return report.select("object_key", "pass_rate", (F.col("pass_rate") >= threshold).alias("passed"))


def gated_records(validated: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Valid records of passing batches."""
    passing = verdicts.filter("passed").select("object_key")
    return validated.filter("valid").join(passing, "object_key", "left_semi")
