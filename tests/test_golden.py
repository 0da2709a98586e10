"""Small hand-made inputs with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendwise.operators import cumulative, evaluation as V, monitoring as D

LABELS = [1, 1, 0, 1, 0, 1, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.65, 0.6, 0.4, 0.3, 0.1]


@pytest.fixture()
def scored(spark):
    rows = [("m", 0, i, p, y) for i, (p, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, "model_id string, batch_id int, application_id int, p double, y int")


def test_threshold_metrics(scored):
    r = V.threshold_metrics(scored, 0.65).first()
    assert r["accuracy"] == pytest.approx(0.75) and r["precision"] == pytest.approx(0.75)
    assert r["recall"] == pytest.approx(0.75) and r["f1"] == pytest.approx(0.75)
    assert r["roc_auc"] == pytest.approx(0.78125)
    assert r["log_loss"] == pytest.approx(0.582918, abs=1e-6)
    assert V.probability_losses(scored).first()["mse"] == pytest.approx(0.2040625)


def test_best_f1(scored):
    best = V.best_threshold_metrics(V.curve(scored, ["model_id"])).first()
    assert best["max_f1"] == pytest.approx(0.8) and best["max_f1_threshold"] == pytest.approx(0.4)


def test_auc_matches_pairs_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [("m", 0, i, round(rnd.random(), 2), rnd.randint(0, 1)) for i in range(400)]
    df = spark.createDataFrame(rows, "model_id string, batch_id int, application_id int, p double, y int")
    pos = [p for _, _, _, p, y in rows if y == 1]
    neg = [p for _, _, _, p, y in rows if y == 0]
    want = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    got = V.auc_from_curve(V.curve(df, ["model_id"]), ["model_id"]).first()["roc_auc"]
    assert got == pytest.approx(want, abs=1e-12)


def test_wasserstein_golden(spark):
    ref = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3]], "x double")
    cur = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    r = D.drift_scores(ref, cur, ["x"], []).first()
    assert r["score"] == pytest.approx(0.894427, abs=1e-6)
    same = D.drift_scores(ref, ref, ["x"], []).first()
    assert same["score"] == 0.0


def test_jensen_shannon_golden(spark):
    ref = spark.createDataFrame([("0",)] * 1894 + [("1",)] * 8106, "y string")
    cur = spark.createDataFrame([("0",)] * 2225 + [("1",)] * 7775, "y string")
    r = D.drift_scores(ref, cur, [], ["y"]).first()
    assert r["score"] == pytest.approx(0.02895125474571893, abs=1e-12)
    back = D.drift_scores(cur, ref, [], ["y"]).first()
    assert back["score"] == pytest.approx(r["score"], abs=1e-15)
    assert 0 <= r["score"] <= math.sqrt(math.log(2))


def test_confusion_f1_golden():
    tn, fp, fn, tp = 4174, 8217, 1343, 46054
    p, r = tp / (tp + fp), tp / (tp + fn)
    assert 2 * p * r / (p + r) == pytest.approx(0.9059684463154581, abs=1e-15)


def test_p25_golden(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 10]], "g string, v double")
    r = cumulative.exact_percentiles(df, ["g"], "v", [0.25], ["p25"]).first()
    assert r["p25"] == pytest.approx(1.75)


def test_percentiles_match_numpy_whatever_the_buckets(spark):
    import numpy as np

    rnd = np.random.default_rng(3)
    vals = {g: rnd.integers(0, 500, size=n).astype(float) for g, n in [("a", 1), ("b", 2), ("c", 777), ("d", 3000)]}
    rows = [(g, float(v)) for g, vs in vals.items() for v in vs] + [("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    for buckets in (1, 4, 64):
        got = {r["g"]: r for r in cumulative.exact_percentiles(df, ["g"], "v", probs, names, ranges=buckets).collect()}
        for g, vs in vals.items():
            want = np.quantile(vs, probs)
            assert [got[g][n] for n in names] == pytest.approx(list(want))
            assert got[g]["n"] == len(vs)


def test_running_totals_match_brute_force(spark):
    import random

    rnd = random.Random(11)
    rows = [(g, float(v), rnd.randint(0, 5)) for g in ("x", "y") for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    for desc in (False, True):
        single = cumulative.running_totals(df, ["g"], "v", ["c"], descending=desc, ranges=1)
        out = cumulative.running_totals(df, ["g"], "v", ["c"], descending=desc, ranges=8)
        got = {(r["g"], r["v"]): (r["cum_c"], r["prev_value"], r["next_value"]) for r in out.collect()}
        for g in ("x", "y"):
            seq = sorted([(v, c) for gg, v, c in rows if gg == g], reverse=desc)
            run = 0
            for i, (v, c) in enumerate(seq):
                run += c
                prev = seq[i - 1][0] if i > 0 else None
                nxt = seq[i + 1][0] if i + 1 < len(seq) else None
                assert got[(g, v)] == (run, prev, nxt)
        assert sorted(single.select("g", "v", "cum_c", "prev_value", "next_value").collect()) == sorted(
            out.select("g", "v", "cum_c", "prev_value", "next_value").collect())


def test_apply_threshold_boundary(spark):
    df = spark.createDataFrame([(0.65,), (0.6499999,), (None,)], "predicted_probability_approved double")
    got = [r["predicted_label_custom_threshold"] for r in V.apply_threshold(df).collect()]
    assert got == [1, 0, None]
    assert V.apply_threshold(df).select(F.max("custom_threshold")).first()[0] == 0.65


def test_score_drift_self_is_zero_and_shift_is_positive(spark):
    from lendwise.plans.monitoring import score_drift_by_model

    import datetime

    ts = datetime.datetime(2024, 1, 1)
    rows = []
    for batch, shift in ((1, 0.0), (2, 0.0), (3, 0.2)):
        for i in range(50):
            rows.append((i, batch, "m", min(1.0, i / 100 + shift), 0.65, ts))
    log = spark.createDataFrame(rows, "application_id long, batch_id long, model_id string, "
                                      "predicted_probability_approved double, custom_threshold double, scored_at timestamp")
    got = {r["batch_id"]: r["score"] for r in score_drift_by_model(log, 1).collect()}
    assert got[2] == 0.0
    assert got[3] > 0.1


def test_new_filings_reach_the_cleaned_table(spark, sf001, tmp_path):
    from lendwise.plans import common

    raw = spark.read.parquet(f"{sf001}/loan_applications.parquet")
    path = f"{tmp_path}/loan_applications.parquet"
    half = F.abs(F.hash("application_id")) % 2
    raw.filter(half == 0).write.parquet(path)
    before = common.eda_table(spark, str(tmp_path)).count()
    raw.filter(half == 1).write.mode("append").parquet(path)
    assert before < common.eda_table(spark, str(tmp_path)).count() == common.eda_table(spark, sf001).count()


def test_curves_of_billions_of_rows_and_of_one_class(spark):
    from lendwise.operators import evaluation as V

    n = 4_000_000_000
    points = [("a", 0.9, n, 0, n, 0, n, n), ("a", 0.1, 0, n, n, n, n, n), ("b", 0.5, 0, 3, 0, 3, 0, 3)]
    names = "model_id string, p double, pos bigint, neg bigint, tp bigint, fp bigint, tot_pos bigint, tot_neg bigint"
    cur = spark.createDataFrame(points, names)
    assert {r.model_id: r.roc_auc for r in V.auc_from_curve(cur, ["model_id"]).collect()} == {"a": 1.0, "b": None}
    assert V.confusion_at_max_f1(cur).filter("model_id = 'b'").count() == 2


def test_drift_of_many_uploads_equals_that_of_each(spark):
    import random

    import numpy as np

    from lendwise.operators import monitoring

    rnd = random.Random(5)
    draw = {"a": lambda: float(rnd.randint(0, 30)), "b": lambda: rnd.gauss(2, 5)}
    ref = [(c, "ref", draw[c]()) for c in "ab" for _ in range(200)]
    cur = [(i, c, draw[c]() * (1 + i / 5) + i) for i in range(-3, 4) for c in "ab" for _ in range(rnd.randint(1, 60))]
    cur += [(9, c, v) for c, _, v in ref] + [(10, "a", 500.0), (11, "b", -500.0), (12, "c", 1.0)]
    ref_long = spark.createDataFrame(ref, "column string, side string, v double")
    cur_long = spark.createDataFrame(cur, "batch_id long, column string, v double")
    got = {(r["batch_id"], r["column"]): r for r in monitoring.wasserstein_vs_reference(ref_long, cur_long).collect()}
    assert len(got) == 7 * 2 + 5
    for (batch, column), r in got.items():
        xs = sorted(v for c, _, v in ref if c == column)
        ys = sorted(v for i, c, v in cur if (i, c) == (batch, column))
        if not xs:
            assert (r["n_ref"], r["score"]) == (0, None)
            continue
        grid = sorted({*xs, *ys})
        area = sum(abs(sum(x <= p for x in xs) / len(xs) - sum(y <= p for y in ys) / len(ys)) * (q - p) for p, q in zip(grid, grid[1:]))
        assert r["score"] == pytest.approx(area / np.std(xs), abs=1e-9)
        assert (r["n_ref"], r["n_cur"]) == (len(xs), len(ys))
