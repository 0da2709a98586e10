"""Whether lenders treat similar applications alike, whoever files them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.functions.text import strip_ws
from lendwise.operators.cleaning import action_code
from lendwise.plans import common
from lendwise.plans.cleaning import WHITE_SPACE_SQL, number_sql

ATTRIBUTES = ("derived_race", "derived_sex")
#: What makes two applications to one lender similar.
STRATUM = ("loan_purpose", "debt_to_income_ratio")

FAIR_LENDING_REPORT_SQL = f"""
WITH ws AS (SELECT {WHITE_SPACE_SQL} AS w),
a AS (SELECT DISTINCT application_id, lei, {number_sql("trim(action_taken, ws.w)")} AS code,
  trim(loan_purpose, ws.w) AS p, trim(debt_to_income_ratio, ws.w) AS d, trim(derived_race, ws.w) AS race, trim(derived_sex, ws.w) AS sex
  FROM loan_applications, ws),
s AS (SELECT *, code IN (1, 2) AS ok, avg(CAST(code IN (1, 2) AS DOUBLE)) OVER (PARTITION BY lei, p, d) AS rate FROM a WHERE code IN (1, 2, 3)),
g AS (SELECT lei, 'derived_race' AS attribute, race AS "group", ok, rate FROM s WHERE race IS NOT NULL
  UNION ALL SELECT lei, 'derived_sex', sex, ok, rate FROM s WHERE sex IS NOT NULL)
SELECT lei, attribute, "group", count(*) AS decided, count(*) FILTER (WHERE ok) AS approved,
  count(*) FILTER (WHERE ok) / count(*) AS approval_rate, sum(rate) AS expected,
  CASE WHEN sum(rate) > 0 THEN count(*) FILTER (WHERE ok) / sum(rate) END AS ratio
FROM g GROUP BY ALL
"""


def fair_lending_report(applications: DataFrame) -> DataFrame:
    """Approvals of each race and sex group of a lender, and how many its own treatment of similar applications would give.

    Applications to one lender with the same purpose and debt-to-income band are
    similar, and each is expected to be approved at their common rate.  All sums
    are taken over counts per lender, band and group, so a lender that files a
    large part of all records is no more work than its number of bands.  A record
    delivered twice counts once.
    """
    text = {c: strip_ws(F.col(c)).alias(c) for c in (*STRATUM, *ATTRIBUTES)}
    rows = applications.select(C.KEY, "lei", action_code(F.col(C.OUTCOME)).alias("code"), *text.values()).filter(F.col("code").isin(1.0, 2.0, 3.0))
    approved = F.count_if(F.col("code") < 3).alias("approved")
    cells = rows.dropDuplicates([C.KEY]).groupBy("lei", *STRATUM, *ATTRIBUTES).agg(F.count("*").alias("decided"), approved)
    similar = Window.partitionBy("lei", *STRATUM)
    cells = cells.withColumn("rate", F.sum("approved").over(similar) / F.sum("decided").over(similar))
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group")) for a in ATTRIBUTES])).alias("g")
    found = cells.select("lei", "decided", "approved", "rate", groups).filter("g.group IS NOT NULL")
    report = found.groupBy("lei", "g.attribute", "g.group").agg(
        F.sum("decided").alias("decided"), F.sum("approved").alias("approved"), F.sum(F.col("rate") * F.col("decided")).alias("expected")
    )
    return report.select(
        "lei", "attribute", "group", "decided", "approved", (F.col("approved") / F.col("decided")).alias("approval_rate"), "expected",
        F.when(F.col("expected") > 0, F.col("approved") / F.col("expected")).alias("ratio"),
    )


def fair_lending_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and expected approvals by lender, race and sex over all decided applications."""
    return fair_lending_report(common.raw_applications(spark, data_dir))
