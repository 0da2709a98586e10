"""Fits and encodings that stay small and quick as rows grow."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lendwise.operators import modeling as M


def test_network_learns_from_weighted_rows(spark):
    # One corner of a square is approved far less often than it is filed; a linear model can't tell the classes apart.
    points = [(float(i % 2), float(i // 2 % 2)) for i in range(400)]
    rows = [(Vectors.dense(x, y), float(x != y), int(x != y)) for x, y in points if (x, y) != (1.0, 0.0)] + [(Vectors.dense(1.0, 0.0), 1.0, 1)] * 3
    table = spark.createDataFrame(rows, ["features", "label", "loan_approved"])
    counts = (len(rows), sum(r[2] for r in rows))
    net, correction = M.fit_classifier(table, M.ModelSpec("net", "neural_net", {"hidden": [6], "maxIter": 200, "seed": 3}), counts)
    scored = correction.transform(net.transform(table)).groupBy("label").agg(F.avg(M.SCORE).alias("p")).collect()
    means = {r["label"]: r["p"] for r in scored}
    assert means[1.0] > 0.9 and means[0.0] < 0.1


def test_forests_remember_where_rows_are():
    for family in ("random_forest", "randomized_trees"):
        assert M.ModelSpec("forest", family).classifier().getCacheNodeIds()


def test_parts_of_a_fit_grow_with_its_rows(spark, monkeypatch):
    monkeypatch.setattr(M, "MOST_ROWS_PER_TASK", 100)
    rows = spark.range(0, 1000, 1, 2)
    parts = M.in_small_parts(rows, 1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 10 and max(r["count"] for r in parts) < 200
    assert M.in_small_parts(rows, 150).rdd.getNumPartitions() == 2


def test_places_take_one_number_each(spark):
    names = "application_id long, split string, loan_approved int, county_code string, loan_type string, income double"
    train = spark.createDataFrame([(i, "train", i % 2, str(i % 700), str(i % 3), float(i)) for i in range(1400)], names)
    new = spark.createDataFrame([(1, "holdout", 0, "unseen", "1", None), (2, "holdout", 1, None, "1", None), (3, "holdout", 1, "5", "1", None)], names)
    encoders = M.fit_encoders(train, "ranks", ["income"], ["county_code", "loan_type"])
    arrays = lambda rows: [r["features"].toArray().tolist() for r in encoders.transform(rows).orderBy("application_id").collect()]
    unseen, missing, known = arrays(new)
    assert len(known) < 10 and unseen == missing != known
    assert len({x[1] for x in arrays(train)}) == 700
