"""Uploads are compared with a reference that is stored once."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwise.operators.monitoring import earliest_batch
from lendwise.plans import monitoring
from lendwise.session import scratch_path


def test_later_runs_need_no_reference_upload(spark, sf001):
    uploads, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("scoring_batches", "prediction_log"))
    store, first = scratch_path(spark, "monitoring"), earliest_batch(uploads)
    latest = uploads.agg(F.max("batch_id")).first()[0]
    before = uploads.filter(F.col("batch_id") != latest)
    assert monitoring.monitor_uploads(before, log, store).filter(F.col("batch_id").isin(first, latest)).count() == 0
    reference = monitoring.StoredReference(spark, store)
    assert reference.batch_id == first
    summary = reference.read("summary").filter("metric = 'column_kinds' AND key = 'row_count'").first()
    assert summary["value"] == uploads.filter(F.col("batch_id") == first).count()
    # The second run is given the new upload alone.
    alone = monitoring.monitor_uploads(uploads.filter(F.col("batch_id") == latest), log, store)
    whole = monitoring.monitor_batches(monitoring.scored_batch(uploads, log), first).filter(F.col("batch_id") == latest)
    rows = lambda df: sorted((r["column"], r["kind"], r["score"] and round(r["score"], 9), r["drifted"]) for r in df.collect())
    assert rows(alone) == rows(whole) and len(rows(alone)) == 10
    assert monitoring.StoredReference(spark, store).batch_id == first
