"""Splits and samples: exact, disjoint, repeatable and independent of partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendwise.operators import sampling


@pytest.fixture()
def keyed(spark):
    # Ids 0..4999 with every tenth id delivered twice (identical copies).
    rows = [(i, i % 7) for i in range(5000)] + [(i, i % 7) for i in range(0, 5000, 10)]
    return spark.createDataFrame(rows, "application_id long, v long")


def test_holdout_is_exact_and_by_id(keyed):
    a = sampling.holdout_split(keyed, 700, 42)
    ids = a.filter(F.col("split") == "holdout").select("application_id").distinct().count()
    assert ids == 700
    # copies share their split
    assert a.groupBy("application_id").agg(F.countDistinct("split").alias("k")).filter("k > 1").count() == 0
    assert a.count() == keyed.count()


def test_holdout_independent_of_partitioning(keyed):
    a = {r[0] for r in sampling.holdout_split(keyed, 300, 42).filter("split = 'holdout'").select("application_id").collect()}
    b = {r[0] for r in sampling.holdout_split(keyed.repartition(7), 300, 42).filter("split = 'holdout'").select("application_id").collect()}
    c = {r[0] for r in sampling.holdout_split(keyed, 300, 43).filter("split = 'holdout'").select("application_id").collect()}
    assert a == b and a != c


def test_holdout_too_large_is_an_error(keyed):
    with pytest.raises(ValueError):
        sampling.holdout_split(keyed, 6000, 42).count()


def test_split_ratio_share(keyed):
    s = sampling.split_ratio(keyed, 0.8, 42)
    per_id = s.select("application_id", "part").distinct()
    n = per_id.count()
    assert n == 5000
    test_share = per_id.filter("part = 'test'").count() / n
    assert abs(test_share - 0.2) <= 3 * math.sqrt(0.8 * 0.2 / n) + 1 / n


def test_sample_cap(keyed):
    assert sampling.sample_cap(keyed, 10_000).count() == keyed.count()
    capped = sampling.sample_cap(keyed, 1234)
    assert capped.count() == 1234
    again = sampling.sample_cap(keyed.repartition(3), 1234)
    assert sorted(capped.collect()) == sorted(again.collect())


def test_folds_are_balanced(keyed):
    f = keyed.select("application_id").distinct().withColumn("fold", sampling.fold_of(F.col("application_id"), 5, 42))
    counts = {r["fold"]: r["count"] for r in f.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4}
    assert all(abs(c - 1000) <= 3 * math.sqrt(5000) for c in counts.values())
