"""Headline rules on made-up insight documents."""

from pyspark.sql import functions as F

from jobtide.operators import insight

SCHEMA = (
    "top_skills array<struct<skill:string,demand:bigint>>, "
    "rising_skills array<struct<skill:string,current:bigint,prior:bigint,pct_change:double>>, "
    "remote_share_pct double"
)


def _headline(spark, top, rising, remote):
    doc = spark.createDataFrame([(top, rising, remote)], SCHEMA)
    return doc.select(insight.headline(doc)).first()[0]


def test_full_headline(spark):
    got = _headline(spark, [("python", 12)], [("dbt", 5, 2, 150.0)], 0.0)
    assert got == "Top skill today: python (12 postings) | Fastest riser: dbt (+150.0% WoW) | Remote share: 0.0%"


def test_negative_riser_left_out(spark):
    got = _headline(spark, [("sql", 3)], [("aws", 3, 4, -12.0)], 33.3)
    assert got == "Top skill today: sql (3 postings) | Remote share: 33.3%"


def test_empty_document(spark):
    assert _headline(spark, [], [], None) == "No new job-market activity today."


def test_payload_keeps_nulls(spark, small):
    from jobtide.plans import queries as Q

    row = Q.insight_rows(spark, small).orderBy(F.col("insight_date").desc()).first()
    assert '"remote_share_pct":' in row["payload"]
