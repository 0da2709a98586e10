"""Jobs whose result SQL cannot state exactly, checked against brute force, laws or held-out quality."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lendwise.operators import evaluation as V
from lendwise.operators import monitoring as D
from lendwise.plans import common, monitoring, training


def _auc(df, p, y="loan_approved"):
    s = df.select(F.lit("m").alias("model_id"), F.col(p).alias("p"), F.col(y).cast("int").alias("y"))
    return V.auc_from_curve(V.curve(s, ["model_id"]), ["model_id"]).first()["roc_auc"]


def test_duplicated_columns_brute_force(spark):
    pdf = pd.DataFrame({
        "application_id": range(100), "batch_id": 1, "uploaded_at": pd.Timestamp("2024-01-01"),
        "a": [float(i % 7) for i in range(100)],
        "b": [float(i % 7) if i < 97 else None for i in range(100)],
        "c": [float(i % 5) for i in range(100)],
        "s": ["x"] * 100, "t": ["x"] * 100,
    })
    df = spark.createDataFrame(pdf)
    got = {(r["a"], r["b"]): (round(r["share"], 6), r["exact"]) for r in D.duplicated_columns(df, ["a", "b", "c", "s", "t"]).collect()}
    assert got == {("a", "b"): (0.97, False), ("s", "t"): (1.0, True)}


def test_cross_validate_quality_and_folds(spark, sf001):
    oof = training.cross_validate_query(spark, sf001)
    train = common.train_rows(spark, sf001)
    assert oof.count() == train.count()
    n_ids = train.select("application_id").distinct().count()
    for r in oof.select("application_id", "fold").distinct().groupBy("fold").count().collect():
        assert abs(r["count"] - n_ids / 5) <= 3 * math.sqrt(n_ids)
    assert _auc(oof, "oof_score") >= 0.70


def test_score_batch_quality(spark, sf001):
    scored = training.score_batch_query(spark, sf001)
    uploads = spark.read.parquet(f"{sf001}/scoring_batches.parquet")
    assert scored.count() == uploads.count()
    assert _auc(scored.filter("loan_approved IS NOT NULL"), "predicted_probability_approved") >= 0.70
    ref = D.earliest_batch(uploads)
    share = common.train_rows(spark, sf001).agg(F.avg("loan_approved")).first()[0]
    mean = scored.filter(F.col("batch_id") == ref).agg(F.avg("predicted_probability_approved")).first()[0]
    assert abs(mean - share) <= 0.05


def test_baseline_report_covers_every_column(spark, sf001):
    rep = monitoring.baseline_report_query(spark, sf001)
    shares = {r["column"] for r in rep.filter("metric = 'top_share'").collect()}
    assert len(shares) == 31
