"""Streaming jobs: continuous cleaning, upload monitoring and the running prediction summary.

Each query runs its stream over everything available (``availableNow``),
with its checkpoint and output under the shared checkpoint folder, and
returns the resulting table.  Started again with the same folders, a job
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.plans import evaluation, monitoring
from lendwise.session import scratch_path
from lendwise.sources.tables import read_table, table_path
from lendwise.streaming import ingest
from lendwise.streaming.monitor import BatchMonitor, start_monitor
from lendwise.streaming.summary import SummaryUpdater, start_summary


def ingest_applications_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean filed records as they arrive; the result equals the batch cleaning."""
    source = table_path(data_dir, "loan_applications")
    root = scratch_path(spark, "ingest_stream")
    schema = ingest.raw_schema(spark, source)
    out = ingest.run_ingest(spark, source, f"{root}/cleaned", f"{root}/checkpoint", schema)
    return out.select(*C.EDA_COLUMNS)


def run_monitor_stream(spark: SparkSession, source: str, log: DataFrame, root: str,
                       model_id: str = monitoring.DEFAULT_MODEL, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    mon = BatchMonitor(
        spark,
        root,
        score_rows=lambda rows: monitoring.scored_batch(rows, log, model_id),
        report_batches=monitoring.monitor_batches,
    )
    q = start_monitor(spark, source, schema, mon, f"{root}/checkpoint", True, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return mon.result().select("batch_id", "column", "kind", "score", "drifted")


def monitor_batch_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """As uploads arrive: fix the first as reference and report drift of each later one."""
    source = table_path(data_dir, "scoring_batches")
    log = read_table(spark, data_dir, "prediction_log")
    return run_monitor_stream(spark, source, log, scratch_path(spark, "monitor_stream"))


def run_summary_stream(spark: SparkSession, source: str, uploads: DataFrame, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    upd = SummaryUpdater(spark, root, uploads, evaluation.prediction_summary)
    q = start_summary(spark, source, schema, upd, f"{root}/checkpoint", True, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    out = upd.result()
    if out is None:
        return evaluation.prediction_summary(spark.read.schema(schema).parquet(source).limit(0), uploads)
    return out


def prediction_summary_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and model summary of logged scores, kept up to date as scores stream in."""
    source = table_path(data_dir, "prediction_log")
    uploads = read_table(spark, data_dir, "scoring_batches")
    out = run_summary_stream(spark, source, uploads, scratch_path(spark, "summary_stream"))
    return out.select(
        "batch_id", "model_id", "rows", "threshold", "has_labels", "approve_rate", "deny_rate", "mean_probability",
        "accuracy", "precision", "recall", "f1", "roc_auc", "log_loss",
    ).withColumn("rows", F.col("rows").cast("bigint"))
