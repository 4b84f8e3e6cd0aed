"""Business rules of the job-posting pipeline, stated as data.

Every operator takes these as default arguments, so a team can swap a
taxonomy, an alias map or a data-quality contract without touching code.
The values below must stay exactly as written: results are compared with
the established pipeline's output.
"""

from __future__ import annotations

# Days a fingerprint stays in the dedup index after its last admission.
DEDUP_WINDOW_DAYS = 30

# Maximum age, in whole days, of a posting that still counts as fresh.
FRESHNESS_MAX_AGE_DAYS = 90

# Minimum batch pass rate for the load gate (exactly 0.80 passes).
PASS_RATE_THRESHOLD = 0.80

# Plausible annual salary bounds, inclusive.
SALARY_MIN_BOUND = 1_000.0
SALARY_MAX_BOUND = 2_000_000.0

# Source recorded for a raw record that carries no `source` key.
DEFAULT_SOURCE = "apify"

# Company name stored for a record whose company is missing or blank.
UNKNOWN_COMPANY = "Unknown"

# Canonical field -> alternate key used by the second feed shape.
# The canonical key wins when its value is truthy.
FIELD_ALIASES: list[tuple[str, str]] = [
    ("id", "jobId"),
    ("title", "jobTitle"),
    ("company", "companyName"),
    ("location", "jobLocation"),
    ("description", "jobDescription"),
    ("url", "jobUrl"),
    ("salary", "salaryRange"),
    ("posted_at", "postedAt"),
]

# The 15 canonical posting columns, in order.
CANONICAL_COLUMNS: list[str] = [
    "job_id", "source", "title", "company", "location", "description", "url",
    "salary_raw", "salary_min", "salary_max", "salary_avg",
    "posted_at", "ingested_at", "search_query", "search_location",
]
CANONICAL_DOUBLE_COLUMNS = {"salary_min", "salary_max", "salary_avg"}

# Columns the tagging stage adds.
FEATURE_COLUMNS: list[str] = ["skills", "skill_count", "experience_level", "work_mode", "feature_extracted_at"]

# Skill label -> word-bounded regex patterns (Python syntax, matched against
# lower-cased text).  A posting gets a label when any of its patterns match.
SKILL_PATTERNS: dict[str, list[str]] = {
    "python": [r"\bpython\b", r"\bpyspark\b"],
    "sql": [r"\bsql\b", r"\bpostgres(?:ql)?\b", r"\bmysql\b", r"\btsql\b"],
    "spark": [r"\bapache\s+spark\b", r"\bpyspark\b", r"\bspark\s+sql\b"],
    "aws": [
        r"\baws\b",
        r"\bamazon\s+web\b",
        r"\blambda\b",
        r"\bs3\b",
        r"\bglue\b",
        r"\bredshift\b",
        r"\bathena\b",
    ],
    "azure": [r"\bazure\b", r"\bsynapse\b", r"\bdata\s+factory\b"],
    "gcp": [r"\bgcp\b", r"\bgoogle\s+cloud\b", r"\bbigquery\b", r"\bdataflow\b"],
    "airflow": [r"\bairflow\b", r"\bapache\s+airflow\b"],
    "dbt": [r"\bdbt\b", r"\bdata\s+build\s+tool\b"],
    "kafka": [r"\bkafka\b", r"\bapache\s+kafka\b"],
    "docker": [r"\bdocker\b", r"\bcontaineri[sz]"],
    "kubernetes": [r"\bkubernetes\b", r"\bk8s\b"],
    "snowflake": [r"\bsnowflake\b"],
    "databricks": [r"\bdatabricks\b"],
    "pandas": [r"\bpandas\b"],
    "git": [r"\bgit\b", r"\bgithub\b", r"\bgitlab\b"],
    "java": [r"\bjava\b"],
    "scala": [r"\bscala\b"],
    "terraform": [r"\bterraform\b", r"\biac\b"],
    "etl": [r"\betl\b", r"\belt\b", r"\bpipeline\b"],
    "data_modeling": [r"\bdata\s+model(?:ing)?\b", r"\bdimensional\b", r"\bstar\s+schema\b"],
}

# Experience levels in rule order; the first level with a matching pattern
# wins (case-insensitive), else "unknown".
EXPERIENCE_LEVEL_PATTERNS: list[tuple[str, list[str]]] = [
    (
        "entry",
        [r"\bjunior\b", r"\bentry.?level\b", r"\bgraduate\b", r"\bfresher\b", r"\b0.?[–-]?\s*2\s*years?\b"],
    ),
    ("mid", [r"\bmid.?level\b", r"\b2.?[–-]?\s*5\s*years?\b", r"\b3\+?\s*years?\b"]),
    (
        "senior",
        [r"\bsenior\b", r"\bsr\b", r"\blead\b", r"\bprincipal\b", r"\b5\+?\s*years?\b", r"\b7\+?\s*years?\b"],
    ),
    ("manager", [r"\bmanager\b", r"\bdirector\b", r"\bvp\b", r"\bhead\s+of\b"]),
]

# Work modes in rule order; the first mode with a matching pattern wins
# (case-insensitive), else "unknown".
WORK_MODE_PATTERNS: list[tuple[str, list[str]]] = [
    ("remote", [r"\bremote\b", r"\bwork\s+from\s+home\b", r"\bwfh\b"]),
    ("hybrid", [r"\bhybrid\b"]),
    ("onsite", [r"\bonsite\b", r"\bon.?site\b", r"\bin.?office\b", r"\bin\s+person\b"]),
]

UNKNOWN_LABEL = "unknown"

# Data-quality contract of a feature record: field -> (expected type, required).
# Expected type names follow JSON-as-Python naming: "str" or "float"
# (a float field also accepts integers, never booleans).
DQ_CONTRACT: list[tuple[str, str, bool]] = [
    ("job_id", "str", True),
    ("title", "str", True),
    ("company", "str", True),
    ("location", "str", False),
    ("salary_min", "float", False),
    ("salary_max", "float", False),
    ("salary_avg", "float", False),
    ("posted_at", "str", False),
    ("source", "str", False),
]

# Number of error and warning samples kept in a batch report.
DQ_REPORT_SAMPLE = 50

# Fact columns that a later load of a known job overwrites (nulls included);
# every other column keeps its first written value.
FACT_MUTABLE_COLUMNS: list[str] = [
    "salary_avg", "experience_level", "work_mode", "skill_count", "feature_extracted_at", "load_date",
]

FACT_COLUMNS: list[str] = [
    "job_id", "source", "title", "company_id", "location", "url",
    "salary_min", "salary_max", "salary_avg", "experience_level", "work_mode",
    "skill_count", "posted_at", "ingested_at", "feature_extracted_at", "load_date",
]

# Headline used when the day's insight has nothing to report.
EMPTY_HEADLINE = "No new job-market activity today."

# Alarm settings for the run metrics.
ALARM_WINDOW = "5 minutes"
ALARM_DURATION_P99_MS = 170_000.0
ALARM_DURATION_PERIODS = 3
ALARM_PASS_RATE_WINDOW = "1 hour"
ALARM_PASS_RATE = 0.8

# Stages that report run metrics, and how old the newest load may be on a day that meets its goals.
STAGES: list[str] = ["ingestor", "transformer", "feature_extractor", "loader", "insights"]
SLO_DATA_AGE_DAYS = 1

# Skills that a learning path starts from unless others are given.
KNOWN_SKILLS: list[str] = ["python", "sql"]
