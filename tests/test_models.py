"""Model checks on the sf0.01 tables: encoding, quality floors, persistence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lendwise.operators import evaluation as V
from lendwise.operators import modeling as M
from lendwise.plans import common, training
from lendwise.session import scratch_path


def _auc(df, p="probability_approved", y="loan_approved"):
    s = df.select(F.lit("m").alias("model_id"), F.col(p).alias("p"), F.col(y).cast("int").alias("y"))
    return V.auc_from_curve(V.curve(s, ["model_id"]), ["model_id"]).first()["roc_auc"]


def test_encode_features_shape(spark, sf001):
    feats = common.features_table(spark, sf001, 2000)
    enc = M.encode_features(feats.filter("split = 'train'"), feats)
    sizes = {r["n"] for r in enc.select(F.size("features").alias("n")).distinct().collect()}
    assert len(sizes) == 1
    bad = enc.filter(F.exists("features", lambda x: F.isnan(x) | x.isNull())).count()
    assert bad == 0
    assert enc.count() == feats.count()


def test_balance_weights_law(spark, sf001):
    train = common.train_rows(spark, sf001, 2000)
    w = M.balance_weights(train)
    n = train.count()
    for r in w.groupBy("loan_approved").agg(F.sum("weight").alias("s")).collect():
        assert math.isclose(r["s"], n / 2, rel_tol=1e-9)


def test_linear_model_roundtrip_and_quality(spark, sf001):
    train = common.train_rows(spark, sf001, 2000)
    hold = common.holdout_rows(spark, sf001, 2000)
    model = M.fit_model(train, M.DEFAULT_SPECS["glm"])
    path = scratch_path(spark, "test-model")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel

    loaded = PipelineModel.load(path)
    a = M.score(model, hold).select("application_id", "probability_approved").orderBy("application_id", "probability_approved").collect()
    b = M.score(loaded, hold).select("application_id", "probability_approved").orderBy("application_id", "probability_approved").collect()
    assert a == b
    assert all(0.0 <= r["probability_approved"] <= 1.0 for r in a)
    assert _auc(M.score(model, hold)) >= 0.70
    # The label is never read: scoring without it gives the same scores.
    c = M.score(model, hold.drop("loan_approved")).select("application_id", "probability_approved").orderBy(
        "application_id", "probability_approved").collect()
    assert a == c


def test_stacks_reach_their_best_member(spark, sf001):
    hold, train = common.holdout_rows(spark, sf001), common.train_rows(spark, sf001)
    stacked = common.materialize(training.stacked_ensemble_query(spark, sf001), "stacked")
    best = _auc(M.score(M.fit_model(train, M.DEFAULT_SPECS["gbm"]), hold))
    scores = {}
    for stack in ("all", "best_of_family"):
        part = stacked.filter(F.col("stack") == stack)
        assert part.count() == hold.count()
        assert _auc(part, "probability") >= max(0.75, best - 0.02)
        scores[stack] = sorted(map(tuple, part.select("application_id", "probability").collect()))
    assert scores["all"] != scores["best_of_family"]
