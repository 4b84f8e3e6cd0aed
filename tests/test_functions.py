"""Column functions on small hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from jobtide import config
from jobtide.functions.dates import iso_timestamp, normalise_posted_at
from jobtide.functions.text import clean_text, fingerprint, search_text

SALARY_CASES = [
    ("$80,000 – $100,000", (80000.0, 100000.0, 90000.0)),
    ("$80,000 - $100,000", (80000.0, 100000.0, 90000.0)),
    ("80000-100000", (80000.0, 100000.0, 90000.0)),
    ("80k for 40hrs/week", (80000.0, 80000.0, 80000.0)),
    ("$1.2M", (1200000.0, 1200000.0, 1200000.0)),
    ("$50k", (50000.0, 50000.0, 50000.0)),
    ("$50K", (50000.0, 50000.0, 50000.0)),
    ("-100000", (None, None, None)),
    ("5+ years, 40 hrs/week", (None, None, None)),
    ("Competitive", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
    ("80k-100k", (80000.0, 80000.0, 80000.0)),
    ("80,000 -100,000", (80000.0, 80000.0, 80000.0)),
    ("80-100k", (100000.0, 100000.0, 100000.0)),
    ("5000 monthly", (5e9, 5e9, 5e9)),
    ("12,00,000", (1200000.0, 1200000.0, 1200000.0)),
    ("401k match", (401000.0, 401000.0, 401000.0)),
    ("-180000 to 90000", (90000.0, 90000.0, 90000.0)),
]


DATE_CASES = [
    ("str", "2025-01-15T06:00:00Z", None, "2025-01-15T06:00:00+00:00"),
    ("str", "2025-01-15T06:00:00+05:30", None, "2025-01-15T06:00:00+05:30"),
    ("str", "2025-01-15", None, "2025-01-15T00:00:00"),
    ("int", "1736922600", 1736922600.0, "2025-01-15T06:30:00+00:00"),
    ("str", "yesterday", None, "yesterday"),
    ("str", "  yesterday \t", None, "yesterday"),
    ("null", None, None, None),
    ("str", "", None, None),
    ("str", "2025/01/15", None, "2025-01-15T00:00:00"),
    ("str", "2026-13-45", None, "2026-13-45"),
    ("str", "1736922600", None, "1736922600"),
    ("str", "2025-01-15 06:00:00.500", None, "2025-01-15T06:00:00.500000"),
    ("str", "20250115", None, "2025-01-15T00:00:00"),
]


def test_posted_dates(spark):
    df = spark.createDataFrame([(k, t, d) for k, t, d, _ in DATE_CASES], "k string, t string, d double")
    got = [r[0] for r in df.select(normalise_posted_at(F.col("k"), F.col("t"), F.col("d"))).collect()]
    assert got == [want for *_, want in DATE_CASES]


def test_iso_timestamp_honours_offsets(spark):
    df = spark.createDataFrame(
        [("2025-01-15T06:00:00+05:30",), ("2025-01-15T00:30:00Z",), ("2025-01-15",), ("junk",)], "t string"
    )
    got = [r[0] for r in df.select(F.date_format(iso_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2025-01-15 00:30:00", "2025-01-15 00:30:00", "2025-01-15 00:00:00", None]


def test_clean_text_strips_unicode_space(spark):
    df = spark.createDataFrame([("  a b\t\n",), ("  ",), (None,), ("x",)], "s string")
    assert [r[0] for r in df.select(clean_text(F.col("s"))).collect()] == ["a b", None, None, "x"]


def test_fingerprint_ignores_case_and_renders_null(spark):
    import hashlib

    df = spark.createDataFrame(
        [("Data Engineer", "ACME", "Remote", "j1"), ("data engineer", "acme", "remote", "J1"), (None, "x", None, "1")],
        "t string, c string, l string, j string",
    )
    got = [r[0] for r in df.select(fingerprint(F.col("t"), F.col("c"), F.col("l"), F.col("j"))).collect()]
    assert got[0] == got[1]
    assert got[2] == hashlib.sha256("none|x|none|1".encode()).hexdigest()


TAG_CASES = [
    ("python, pyspark, aws lambda, and apache airflow", ["airflow", "aws", "python", "spark"], None, None),
    ("shipping container", [], None, None),
    ("containerization", ["docker"], None, None),
    ("junior data engineer role", [], "entry", None),
    ("senior data engineer 5+ years", [], "senior", None),
    ("senior, 3+ years", [], "mid", None),
    ("senior manager", [], "senior", None),
    ("fully remote position", [], None, "remote"),
    ("hybrid – 3 days onsite", [], None, "hybrid"),
    ("in-office, bangalore", [], None, "onsite"),
    ("this is not remote", [], None, "remote"),
    ("bare spark jobs", [], None, None),
    ("data pipeline work", ["etl"], None, None),
]


def test_search_text_skips_empty_parts(spark):
    df = spark.createDataFrame([("Senior DE", "", "Zürich"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(search_text(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["senior de zürich", ""]


def test_a_date_is_parsed_once_however_often_its_parts_are_used(spark):
    df = spark.createDataFrame([("2026-01-02T03:04:05Z", "str", 0.0)], "t string, k string, d double")
    for parsed in (iso_timestamp(F.col("t")), normalise_posted_at(F.col("k"), F.col("t"), F.col("d"))):
        plan = df.select(parsed.alias("parsed"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1


def test_offsets_of_every_length(spark):
    texts = ["2026-01-02T03:04:05+01", "2026-01-02T03:04:05-0130", "2026-01-02T03:04:05+01:30:15", "2026-01-02T03:04:05+24:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(iso_timestamp(F.col("t")), "HH:mm:ss")).collect()]
    assert got == ["02:04:05", "04:34:05", "01:33:50", None]


def test_usual_dates_are_read_like_all_others(spark):
    """Dates in the usual form take a short way, which must give what the long one gives for the same time."""
    # A comma before the fraction and a missing colon in the offset keep a text off the short way.
    pairs = {
        "2026-05-04T06:02:31+05:30": "2026-05-04T06:02:31+0530",
        "2026-05-04T06:02:31Z": "2026-05-04T06:02:31+0000",
        "2026-05-04T06:02:31.25-17:59": "2026-05-04T06:02:31,25-17:59",
        "2026-05-04T06:02:31": "2026-05-04 06:02:31",
        "2026-02-30T06:02:31Z": "2026-02-30 06:02:31+00:00",
        "2026-05-04T24:00:00Z": "2026-05-04 24:00:00+00:00",
        "2026-05-04T06:02:60Z": "2026-05-04 06:02:60+00:00",
    }
    df = spark.createDataFrame(list(pairs.items()), "a string, b string")
    texts = [normalise_posted_at(F.lit("str"), F.col(c), F.lit(None).cast("double")) for c in "ab"]
    rows = df.select("a", *[iso_timestamp(F.col(c)) for c in "ab"], *texts).collect()
    assert all(a == b for _, a, b, *_ in rows) and sum(r[1] is None for r in rows) == 3
    assert all(a == b for _, readable, _, a, b in rows if readable)


def test_only_white_space_at_the_ends_is_stripped(spark):
    texts = {"a": "a", "a b": "a b", "é": "é", " é\u00a0": "é", "a\n": "a", "\u2003a": "a", "~": "~", " ": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {t: c for t, c in df.select("t", clean_text(F.col("t"))).collect()} == texts
