"""Evaluation of approval scores against actual outcomes.

Everything works on (label, score) pairs with optional group columns (a
model, or a model and an upload).  Rank-based metrics come from the
"curve": per group, the count of positives and negatives at each distinct
score with running totals in descending score order, computed exactly and
distributed by :func:`lendwise.operators.cumulative.running_totals`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.operators.cumulative import null_safe_join, running_totals
from lendwise.session import materialize

EPS = 1e-15


def distinct_log(prediction_log: DataFrame, scored_only: bool = True) -> DataFrame:
    """One row per (application, batch, model); repeated log rows are copies."""
    log = prediction_log.select("application_id", "batch_id", "model_id", C.PROBABILITY, C.THRESHOLD_COLUMN, "scored_at")
    if scored_only:
        log = log.filter(F.col(C.PROBABILITY).isNotNull())
    # De-duplication combines map-side, so even a key with very many copies
    # costs one partial row per task before the shuffle.
    return log.dropDuplicates(["application_id", "batch_id", "model_id"])


def upload_rows(scoring_batches: DataFrame, cols: Sequence[str] = (C.TARGET,)) -> DataFrame:
    """One row per (application, batch); copies within a batch are equal."""
    return scoring_batches.select("application_id", "batch_id", *cols).dropDuplicates(["application_id", "batch_id"])


def scored_rows(prediction_log: DataFrame, scoring_batches: DataFrame) -> DataFrame:
    """Logged scores joined to known outcomes: model_id, batch_id, p, y."""
    labels = upload_rows(scoring_batches.filter(F.col(C.TARGET).isNotNull()))
    log = distinct_log(prediction_log)
    return log.join(labels, ["application_id", "batch_id"]).select(
        "model_id", "batch_id", "application_id", F.col(C.PROBABILITY).alias("p"), F.col(C.TARGET).cast("int").alias("y")
    )


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))


def log_loss_term(y: Column, p: Column) -> Column:
    q = clipped(p)
    return F.when(y == 1, -F.log(q)).otherwise(-F.log(F.lit(1.0) - q))


def curve(scored: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and distinct score: pos, neg, running tp and fp (scores >= p), totals tot_pos and tot_neg."""
    g = list(group)
    counts = scored.groupBy(*g, "p").agg(
        F.sum("y").cast("long").alias("pos"), F.sum(F.lit(1) - F.col("y")).cast("long").alias("neg")
    )
    return running_totals(counts, g, "p", ["pos", "neg"], descending=True).select(
        *g, "p", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "tot_pos", "tot_neg"
    )


def auc_from_curve(cur: DataFrame, group: Sequence[str]) -> DataFrame:
    """ROC AUC by trapezoids over the curve (ties count half); NULL with one class."""
    g = list(group)
    return cur.groupBy(*g).agg(
        F.first("tot_pos").alias("tot_pos"),
        F.first("tot_neg").alias("tot_neg"),
        F.sum(F.col("neg").cast("decimal(19,0)") * (F.lit(2) * F.col("tp") - F.col("pos")).cast("decimal(19,0)")).alias("_area2"),
    ).select(
        *g,
        "tot_pos",
        "tot_neg",
        F.when((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0),
               F.col("_area2").cast("double") / F.lit(2.0) / (F.col("tot_pos").cast("double") * F.col("tot_neg").cast("double"))).alias("roc_auc"),
    )


def pr_auc_from_curve(cur: DataFrame, group: Sequence[str]) -> DataFrame:
    """Area under precision-recall, starting at recall 0 with the first point's precision."""
    g = list(group)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    prev_prec = F.when(prev_tp + prev_fp == 0, prec).otherwise(prev_tp / (prev_tp + prev_fp))
    piece = F.col("pos") / F.col("tot_pos") * (prec + prev_prec) / F.lit(2.0)
    return cur.groupBy(*g).agg(F.first("tot_pos").alias("_P"), F.sum(F.when(F.col("tot_pos") > 0, piece)).alias("pr_auc")).select(
        *g, F.when(F.col("_P") > 0, F.col("pr_auc")).alias("pr_auc")
    )


def point_metrics(cur: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and mean per-class error at every curve point."""
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("tot_pos"), F.col("tot_neg")
    precision = tp / (tp + fp)
    recall = F.try_divide(tp.cast("double"), P.cast("double"))
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(F.lit(2.0) * precision * recall / (precision + recall))
    mpce = (F.try_divide(fp.cast("double"), N.cast("double")) + F.try_divide((P - tp).cast("double"), P.cast("double"))) / F.lit(2.0)
    return cur.withColumns(
        {
            "accuracy": (tp + (N - fp)) / (P + N),
            "precision": precision,
            "recall": recall,
            "f1": f1,
            "mpce": mpce,
        }
    )


def _best(metric: str, lowest: bool = False) -> Column:
    m = F.col(metric)
    key = -m if lowest else m
    return F.max(F.when(m.isNotNull(), F.struct(key.alias("k"), F.col("p").alias("t"))))


def best_threshold_metrics(cur: DataFrame, group: Sequence[str] = ("model_id",)) -> DataFrame:
    """Best value of each metric with its threshold; ties go to the higher threshold."""
    g = list(group)
    pm = point_metrics(cur)
    agg = pm.groupBy(*g).agg(
        _best("accuracy").alias("_acc"),
        _best("precision").alias("_prec"),
        _best("recall").alias("_rec"),
        _best("f1").alias("_f1"),
        _best("mpce", lowest=True).alias("_mpce"),
    )
    return agg.select(
        *g,
        F.col("_acc.k").alias("max_accuracy"), F.col("_acc.t").alias("max_accuracy_threshold"),
        F.col("_prec.k").alias("max_precision"), F.col("_prec.t").alias("max_precision_threshold"),
        F.col("_rec.k").alias("max_recall"), F.col("_rec.t").alias("max_recall_threshold"),
        F.col("_f1.k").alias("max_f1"), F.col("_f1.t").alias("max_f1_threshold"),
        (-F.col("_mpce.k")).alias("min_mean_per_class_error"), F.col("_mpce.t").alias("min_mean_per_class_error_threshold"),
    )


def confusion_at_max_f1(cur: DataFrame, group: Sequence[str] = ("model_id",)) -> DataFrame:
    """2x2 counts and per-class error at the F1-maximising threshold; the highest score where no F1 exists."""
    g = list(group)
    f1 = _best("f1")
    best = materialize(point_metrics(cur).groupBy(*g).agg(F.coalesce(f1["t"], F.max("p")).alias("t")))
    at = null_safe_join(cur, best, g).filter(F.col("p") == F.col("t"))
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("tot_pos"), F.col("tot_neg")
    rows = F.array(
        F.struct(F.lit(0).alias("actual"), (N - fp).alias("predicted_0"), fp.alias("predicted_1"),
                 F.try_divide(fp.cast("double"), N.cast("double")).alias("error")),
        F.struct(F.lit(1).alias("actual"), (P - tp).alias("predicted_0"), tp.alias("predicted_1"),
                 F.try_divide((P - tp).cast("double"), P.cast("double")).alias("error")),
    )
    return at.select(*g, "t", F.explode(rows).alias("r")).select(
        *g,
        F.col("r.actual").cast("int").alias("actual"),
        F.col("r.predicted_0").cast("bigint").alias("predicted_0"),
        F.col("r.predicted_1").cast("bigint").alias("predicted_1"),
        F.col("r.error").alias("error"),
        F.col("t").alias("threshold"),
    )


def probability_losses(scored: DataFrame, group: Sequence[str] = ("model_id",)) -> DataFrame:
    g = list(group)
    return scored.groupBy(*g).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(log_loss_term(F.col("y"), F.col("p"))).alias("log_loss"),
        F.avg(F.pow(F.col("y") - F.col("p"), 2)).alias("mse"),
    ).withColumn("rmse", F.sqrt("mse"))


def fixed_threshold_counts(scored: DataFrame, group: Sequence[str], t: float) -> DataFrame:
    g = list(group)
    pred = F.col("p") >= F.lit(t)
    return scored.groupBy(*g).agg(
        F.count_if(pred & (F.col("y") == 1)).alias("TP"),
        F.count_if(pred & (F.col("y") == 0)).alias("FP"),
        F.count_if(~pred & (F.col("y") == 1)).alias("FN"),
        F.count_if(~pred & (F.col("y") == 0)).alias("TN"),
        F.avg(log_loss_term(F.col("y"), F.col("p"))).alias("log_loss"),
    )


def rates_from_counts(TP: Column, FP: Column, FN: Column, TN: Column) -> dict[str, Column]:
    """Accuracy, precision, recall and F1, each 0 on a zero denominator."""
    def safe(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision = safe(TP, TP + FP)
    recall = safe(TP, TP + FN)
    return {
        "accuracy": safe(TP + TN, TP + FP + FN + TN),
        "precision": precision,
        "recall": recall,
        "f1": F.coalesce(F.try_divide(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0)),
    }


def threshold_metrics(scored: DataFrame, t: float = C.DEFAULT_THRESHOLD, group: Sequence[str] = ("model_id",)) -> DataFrame:
    g = list(group)
    counts = fixed_threshold_counts(scored, g, t)
    r = rates_from_counts(F.col("TP"), F.col("FP"), F.col("FN"), F.col("TN"))
    auc = auc_from_curve(curve(scored, g), g).select(*g, "roc_auc")
    return null_safe_join(counts, auc, g, "left").select(
        *g, r["accuracy"].alias("accuracy"), r["precision"].alias("precision"), r["recall"].alias("recall"),
        r["f1"].alias("f1"), "roc_auc", "log_loss",
    )


def apply_threshold(df: DataFrame, t: float = C.DEFAULT_THRESHOLD, prob: str = C.PROBABILITY) -> DataFrame:
    """1 when the probability is at least t, 0 below, NULL when unscored; plus the constant threshold."""
    p = F.col(prob)
    return df.withColumns(
        {
            C.PREDICTED_LABEL: F.when(p.isNull(), F.lit(None)).when(p >= F.lit(t), F.lit(1)).otherwise(F.lit(0)).cast("int"),
            C.THRESHOLD_COLUMN: F.lit(float(t)),
        }
    )


def score_histogram(log: DataFrame, bins: int = 20, group: Sequence[str] = ("model_id",), prob: str = C.PROBABILITY) -> DataFrame:
    """Per group: counts of scores in equal bins on [0, 1] (1.0 in the last bin), empty bins included."""
    g = list(group)
    b = F.least(F.floor(F.col(prob) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    counts = log.filter(F.col(prob).isNotNull()).groupBy(*g, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    totals = materialize(counts.groupBy(*g).agg(F.sum("count").alias("_rows")))
    grid = totals.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return null_safe_join(grid, counts, g + ["bin"], "left").select(
        *g,
        F.col("bin").cast("int").alias("bin"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("_rows")).alias("share"),
    )
