"""The check of uploads before they are scored: resent uploads and exchanged columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.operators.features import clipped_ratio
from lendwise.session import scratch_path
from lendwise.sources.tables import read_table

TOLERANCE = 0.000001


def _stale_sql(amount: str, value: str) -> str:
    ratio = f"""CASE WHEN {amount} IS NULL OR {value} IS NULL THEN NULL WHEN {value} <> 0 THEN least(greatest({amount} / {value} * 100, 0), 200)
      WHEN {amount} > 0 THEN 200 WHEN {amount} < 0 THEN 0 END"""
    log = lambda x: f"CASE WHEN {x} > -1 THEN ln(1 + {x}) END"
    pairs = [("log_loan_amount", log(amount)), ("log_property_value", log(value)), ("log_income", log("income")), ("loan_to_value_ratio", ratio)]
    return " OR ".join(f"coalesce(abs({c} - ({x})) > {TOLERANCE}, false)" for c, x in pairs)


CHECK_UPLOADS_SQL = f"""
WITH r AS (SELECT *, {_stale_sql("loan_amount", "property_value")} AS stale, {_stale_sql("property_value", "loan_amount")} AS still FROM scoring_batches),
u AS (SELECT batch_id, count(*) AS rows, count(DISTINCT application_id) AS applications, count(*) FILTER (WHERE stale) AS stale_rows,
  count(*) FILTER (WHERE stale AND NOT still) AS exchanged_rows FROM r GROUP BY batch_id),
a AS (SELECT DISTINCT batch_id, application_id, uploaded_at FROM scoring_batches),
p AS (SELECT x.batch_id, x.application_id, y.batch_id AS other, y.uploaded_at FROM a x JOIN a y ON x.application_id = y.application_id
  AND (y.uploaded_at < x.uploaded_at OR (y.uploaded_at = x.uploaded_at AND y.batch_id < x.batch_id))),
s AS (SELECT batch_id, count(DISTINCT application_id) AS resent FROM p GROUP BY batch_id),
o AS (SELECT batch_id, other, count(*) AS held FROM p GROUP BY batch_id, other, uploaded_at
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, uploaded_at, other) = 1)
SELECT u.batch_id, rows, applications, coalesce(resent, 0) AS resent, other AS copy_of, stale_rows, exchanged_rows,
  CASE WHEN held = applications THEN 'copy' WHEN 2 * exchanged_rows > rows THEN 'exchanged' ELSE 'accepted' END AS verdict
FROM u LEFT JOIN s USING (batch_id) LEFT JOIN o USING (batch_id)
"""


def is_stale(amount: Column, value: Column) -> Column:
    """Whether a derived column differs from what these two amounts and the income give; nulls never differ."""
    derived = {
        "log_loan_amount": F.log1p(amount),
        "log_property_value": F.log1p(value),
        "log_income": F.log1p("income"),
        C.RATIO_FEATURE: clipped_ratio(amount, value),
    }
    differs = F.lit(False)
    for name, x in derived.items():
        differs |= F.coalesce(F.abs(F.col(name) - x) > TOLERANCE, F.lit(False))
    return differs


def earlier_copies(batches: DataFrame) -> DataFrame:
    """For each upload with applications sent before: ``resent``, ``copy_of`` and how many of them that upload ``held``.

    Applications that went through the same uploads are counted together first,
    so uploads are compared once for each such history, not for each application.
    """
    upload = F.struct("uploaded_at", "batch_id")
    histories = batches.groupBy(C.KEY).agg(F.sort_array(F.collect_set(upload)).alias("uploads")).filter(F.size("uploads") > 1)
    counted = histories.groupBy("uploads").agg(F.count("*").alias("n"))
    later = counted.select("uploads", "n", F.posexplode("uploads").alias("i", "upload")).filter("i > 0")
    later = later.select("upload.batch_id", "n", F.expr("slice(uploads, 1, i)").alias("before"))
    resent = later.groupBy("batch_id").agg(F.sum("n").alias("resent"))
    shared = later.select("batch_id", "n", F.explode("before").alias("other")).groupBy("batch_id", "other").agg(F.sum("n").alias("held"))
    most = shared.groupBy("batch_id").agg(F.min(F.struct((-F.col("held")).alias("less"), "other")).alias("most"))
    return resent.join(most, "batch_id").select("batch_id", "resent", F.col("most.other.batch_id").alias("copy_of"), (-F.col("most.less")).alias("held"))


def check_uploads(batches: DataFrame) -> DataFrame:
    """One row for each upload: what it resends, how many rows have stale derived columns, and the verdict.

    An upload is a ``copy`` if one earlier upload holds all its applications, and
    ``exchanged`` if exchanging loan amount and property value mends more than
    half of its rows.  Later uploads never change an upload's row.
    """
    amount, value = F.col("loan_amount"), F.col("property_value")
    rows = batches.select("batch_id", C.KEY, is_stale(amount, value).alias("stale"), is_stale(value, amount).alias("still"))
    # Rows are counted per application first, so that a large upload is not one task's work.
    parts = rows.groupBy("batch_id", C.KEY).agg(
        F.count("*").alias("rows"), F.count_if("stale").alias("stale_rows"), F.count_if(F.col("stale") & ~F.col("still")).alias("exchanged_rows")
    )
    uploads = parts.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"), F.count(C.KEY).alias("applications"), *[F.sum(c).alias(c) for c in ("stale_rows", "exchanged_rows")]
    )
    verdict = (
        F.when(F.col("held") == F.col("applications"), "copy").when(2 * F.col("exchanged_rows") > F.col("rows"), "exchanged").otherwise("accepted")
    )
    return uploads.join(earlier_copies(batches), "batch_id", "left").select(
        "batch_id", "rows", "applications", F.coalesce("resent", F.lit(0)).alias("resent"), "copy_of", "stale_rows", "exchanged_rows",
        verdict.alias("verdict"),
    )


def set_aside(batches: DataFrame, folder: str) -> DataFrame:
    """Check all uploads and write their rows: those fit for scoring to ``accepted``, the others with their verdict to ``set_aside``.

    The report is written to ``report`` and returned.  The folder must be new.
    """
    check_uploads(batches).write.parquet(f"{folder}/report")
    report = batches.sparkSession.read.parquet(f"{folder}/report")
    judged = batches.join(report.select("batch_id", "verdict"), "batch_id").select(*batches.columns, "verdict")
    judged.filter("verdict = 'accepted'").drop("verdict").write.parquet(f"{folder}/accepted")
    judged.filter("verdict <> 'accepted'").write.parquet(f"{folder}/set_aside")
    return report


def check_uploads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all uploads; accepted rows and those set aside are written to the shared folder."""
    return set_aside(read_table(spark, data_dir, "scoring_batches"), scratch_path(spark, "checked-uploads"))
