"""Streams survive a stop and a restart from their checkpoint."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lendwise.operators.cleaning import prepare_eda
from lendwise.plans import common
from lendwise.streaming import ingest
from tests.helpers import as_bag


def test_ingest_resumes_without_loss_or_repeats(spark, sf001):
    raw = common.raw_applications(spark, sf001)
    root = tempfile.mkdtemp(prefix="ingest-test-")
    src = f"{root}/incoming"
    # The filing arrives in four drops; drops 0-1 before the stop, 2-3 after.
    drops = raw.withColumn("_drop", F.abs(F.hash("application_id")) % 4)
    for d in range(2):
        drops.filter(F.col("_drop") == d).drop("_drop").write.mode("append").parquet(src)
    schema = ingest.raw_schema(spark, f"{sf001}/loan_applications.parquet")
    first = ingest.run_ingest(spark, src, f"{root}/out", f"{root}/ckpt", schema, max_files_per_trigger=1)
    n_first = first.count()
    for d in range(2, 4):
        drops.filter(F.col("_drop") == d).drop("_drop").write.mode("append").parquet(src)
    final = ingest.run_ingest(spark, src, f"{root}/out", f"{root}/ckpt", schema, max_files_per_trigger=1)
    want = prepare_eda(raw)
    assert n_first < final.count()
    assert as_bag(final.select(*want.columns).collect()) == as_bag(want.collect())


def test_monitor_stream_equals_batch_job_and_drift_report(spark, sf001):
    from lendwise.operators import monitoring as D
    from lendwise.plans import monitoring as PM, streams

    batch = PM.monitor_batch_query(spark, sf001)
    stream = streams.monitor_batch_stream_query(spark, sf001)
    assert as_bag(stream.select(*batch.columns).collect(), 9) == as_bag(batch.collect(), 9)
    latest = D.latest_batch(PM.batches(spark, sf001))
    one = batch.filter(F.col("batch_id") == latest).drop("batch_id")
    report = PM.drift_report_query(spark, sf001, current=latest)
    assert as_bag(one.collect(), 9) == as_bag(report.select(*one.columns).collect(), 9)


def test_summary_stream_resumes(spark, sf001):
    from lendwise.plans import evaluation, streams

    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    uploads = spark.read.parquet(f"{sf001}/scoring_batches.parquet")
    root = tempfile.mkdtemp(prefix="summary-test-")
    src = f"{root}/incoming"
    # Scores arrive in three drops, the last after a restart; repeats may land in any drop.
    parts = log.withColumn("_drop", F.abs(F.hash("application_id", "model_id", "scored_at")) % 3)
    for d in range(2):
        parts.filter(F.col("_drop") == d).drop("_drop").write.mode("append").parquet(src)
    streams.run_summary_stream(spark, src, uploads, f"{root}/state", max_files_per_trigger=1)
    parts.filter(F.col("_drop") == 2).drop("_drop").write.mode("append").parquet(src)
    final = streams.run_summary_stream(spark, src, uploads, f"{root}/state", max_files_per_trigger=1)
    want = evaluation.prediction_summary(log, uploads)
    assert as_bag(final.select(*want.columns).collect(), 9) == as_bag(want.collect(), 9)


def test_monitor_stream_of_uploads_split_over_files_equals_batch_job(spark, sf001):
    """Every upload, the reference too, arrives over several triggers and a restart."""
    from lendwise.plans import monitoring as PM, streams

    uploads = spark.read.parquet(f"{sf001}/scoring_batches.parquet")
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    want = PM.monitor_batch_query(spark, sf001)
    root = tempfile.mkdtemp(prefix="monitor-test-")
    src = f"{root}/incoming"
    parts = uploads.withColumn("_drop", F.abs(F.hash("application_id")) % 3)
    for stop in ([0, 1], [2]):
        for d in stop:
            parts.filter(F.col("_drop") == d).drop("_drop").coalesce(1).write.mode("append").parquet(src)
        got = streams.run_monitor_stream(spark, src, log, f"{root}/state", max_files_per_trigger=1)
    assert as_bag(got.select(*want.columns).collect(), 9) == as_bag(want.collect(), 9)
