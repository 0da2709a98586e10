"""How late filed records reach the table, by lender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.sources.tables import read_table

LATE_FILING_REPORT_SQL = """
WITH a AS (SELECT DISTINCT application_id, lei, received_at FROM loan_applications),
d AS (SELECT lei, landed_at, received_at FROM delivery_log JOIN a USING (application_id)),
x AS (
  SELECT lei, received_at, max(received_at) OVER (
    PARTITION BY lei ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest
  FROM d),
s AS (SELECT lei, CASE WHEN newest > received_at THEN (epoch_us(newest) - epoch_us(received_at)) / 1e6 END AS seconds FROM x)
SELECT lei, count(*) AS deliveries, count(seconds) AS late, count(seconds) / count(*) AS late_share,
  avg(seconds) AS mean_late_seconds, max(seconds) AS max_late_seconds
FROM s GROUP BY lei
"""


def late_filing_report(deliveries: DataFrame, applications: DataFrame) -> DataFrame:
    """Per lender, the deliveries that landed after a record filed later, and by how much they were late.

    Loads land on full hours, so the newest filing time of each lender and load
    is a small table.  The running maximum is taken there, and each delivery is
    compared with the one before its own load.
    """
    records = applications.groupBy("application_id").agg(F.first("lei").alias("lei"), F.first("received_at").alias("received_at"))
    landed = deliveries.select("application_id", "landed_at").join(records, "application_id")
    before = Window.partitionBy("lei").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    loads = landed.groupBy("lei", "landed_at").agg(F.max("received_at").alias("newest"))
    loads = loads.select("lei", "landed_at", F.max("newest").over(before).alias("newest"))
    lateness = (F.unix_micros("newest") - F.unix_micros("received_at")) / F.lit(1e6)
    seconds = landed.join(loads, ["lei", "landed_at"]).select("lei", F.when(F.col("newest") > F.col("received_at"), lateness).alias("seconds"))
    return seconds.groupBy("lei").agg(
        F.count("*").alias("deliveries"),
        F.count("seconds").alias("late"),
        (F.count("seconds") / F.count("*")).alias("late_share"),
        F.avg("seconds").alias("mean_late_seconds"),
        F.max("seconds").alias("max_late_seconds"),
    )


def late_filing_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries of each lender's filed records."""
    return late_filing_report(read_table(spark, data_dir, "delivery_log"), read_table(spark, data_dir, "loan_applications"))
