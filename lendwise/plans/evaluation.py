"""Evaluation of the scores deployed models logged, against actual outcomes.

Scored rows are the distinct logged scores joined to the upload rows whose
outcome is known.  ``*_SQL`` constants restate each result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.operators import evaluation as V
from lendwise.operators.cumulative import null_safe_join
from lendwise.session import scratch_path
from lendwise.sources.tables import read_table

# ----------------------------------------------------------------- SQL (DuckDB)

_SCORED = """
lg AS (SELECT application_id, batch_id, model_id, any_value(predicted_probability_approved) AS p
       FROM prediction_log WHERE predicted_probability_approved IS NOT NULL GROUP BY ALL),
lb AS (SELECT application_id, batch_id, any_value(loan_approved) AS y
       FROM scoring_batches WHERE loan_approved IS NOT NULL GROUP BY ALL),
s AS (SELECT lg.model_id, lg.batch_id, lg.p, lb.y FROM lg JOIN lb USING (application_id, batch_id))"""

_CURVE = """
pts AS (SELECT model_id, p, CAST(sum(y) AS BIGINT) AS pos, CAST(sum(1 - y) AS BIGINT) AS neg FROM s GROUP BY ALL),
cur AS (SELECT model_id, p, pos, neg,
   sum(pos) OVER (PARTITION BY model_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
   sum(neg) OVER (PARTITION BY model_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp,
   sum(pos) OVER (PARTITION BY model_id) AS tot_pos, sum(neg) OVER (PARTITION BY model_id) AS tot_neg FROM pts),
auc AS (SELECT model_id, any_value(tot_pos) AS tot_pos, any_value(tot_neg) AS tot_neg,
   CASE WHEN any_value(tot_pos) > 0 AND any_value(tot_neg) > 0
        THEN sum(neg * (2 * tp - pos)) / 2.0 / (any_value(tot_pos) * any_value(tot_neg)) END AS roc_auc
   FROM cur GROUP BY model_id)"""

ROC_AUC_SQL = f"""WITH {_SCORED}, {_CURVE}
SELECT model_id, CAST(tot_pos + tot_neg AS BIGINT) AS rows, CAST(tot_pos AS BIGINT) AS positives, roc_auc FROM auc
"""

PR_AUC_SQL = f"""WITH {_SCORED}, {_CURVE},
pr AS (SELECT model_id, tot_pos, pos, tp / (tp + fp) AS prec,
   CASE WHEN (tp - pos) + (fp - neg) = 0 THEN tp / (tp + fp) ELSE (tp - pos) / ((tp - pos) + (fp - neg)) END AS prev_prec
   FROM cur)
SELECT model_id, CAST(any_value(tot_pos) + (SELECT tot_neg FROM auc WHERE auc.model_id = pr.model_id) AS BIGINT) AS rows,
  CASE WHEN any_value(tot_pos) > 0 THEN sum(pos / tot_pos * (prec + prev_prec) / 2.0) END AS pr_auc
FROM pr GROUP BY model_id
"""

_LOSS = "CASE WHEN y = 1 THEN -ln(least(greatest(p, 1e-15), 1 - 1e-15)) ELSE -ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)) END"

PROBABILITY_LOSSES_SQL = f"""WITH {_SCORED}
SELECT model_id, CAST(count(*) AS BIGINT) AS rows, avg({_LOSS}) AS log_loss, avg((y - p) * (y - p)) AS mse,
  sqrt(avg((y - p) * (y - p))) AS rmse
FROM s GROUP BY model_id
"""

_POINTS = """
pm AS (SELECT model_id, p,
   (tp + (tot_neg - fp)) / (tot_pos + tot_neg) AS accuracy,
   tp / (tp + fp) AS prec,
   CASE WHEN tot_pos > 0 THEN tp / tot_pos END AS rec,
   (CASE WHEN tot_neg > 0 THEN fp / tot_neg END + CASE WHEN tot_pos > 0 THEN (tot_pos - tp) / tot_pos END) / 2.0 AS mpce
   FROM cur),
pm2 AS (SELECT *, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2.0 * prec * rec / (prec + rec) END AS f1 FROM pm),
best AS (SELECT model_id,
   max(accuracy) AS max_accuracy, first(p ORDER BY accuracy DESC, p DESC) AS max_accuracy_threshold,
   max(prec) AS max_precision, first(p ORDER BY prec DESC, p DESC) AS max_precision_threshold,
   max(rec) AS max_recall, first(p ORDER BY rec DESC NULLS LAST, p DESC) FILTER (WHERE rec IS NOT NULL) AS max_recall_threshold,
   max(f1) AS max_f1, first(p ORDER BY f1 DESC NULLS LAST, p DESC) FILTER (WHERE f1 IS NOT NULL) AS max_f1_threshold,
   min(mpce) AS min_mean_per_class_error,
   first(p ORDER BY mpce ASC NULLS LAST, p DESC) FILTER (WHERE mpce IS NOT NULL) AS min_mean_per_class_error_threshold
   FROM pm2 GROUP BY model_id)"""

BEST_THRESHOLD_METRICS_SQL = f"""WITH {_SCORED}, {_CURVE}, {_POINTS}
SELECT * FROM best
"""

CONFUSION_AT_MAX_F1_SQL = f"""WITH {_SCORED}, {_CURVE}, {_POINTS},
atf AS (SELECT cur.*, best.max_f1_threshold AS t FROM cur JOIN best ON cur.model_id = best.model_id AND cur.p = best.max_f1_threshold)
SELECT model_id, 0 AS actual, CAST(tot_neg - fp AS BIGINT) AS predicted_0, CAST(fp AS BIGINT) AS predicted_1,
  CASE WHEN tot_neg > 0 THEN fp / tot_neg END AS error, t AS threshold FROM atf
UNION ALL
SELECT model_id, 1, CAST(tot_pos - tp AS BIGINT), CAST(tp AS BIGINT), CASE WHEN tot_pos > 0 THEN (tot_pos - tp) / tot_pos END, t FROM atf
"""

THRESHOLD_METRICS_SQL = f"""WITH {_SCORED}, {_CURVE},
k AS (SELECT model_id,
   count(*) FILTER (WHERE p >= 0.65 AND y = 1) AS tp1, count(*) FILTER (WHERE p >= 0.65 AND y = 0) AS fp1,
   count(*) FILTER (WHERE p < 0.65 AND y = 1) AS fn1, count(*) FILTER (WHERE p < 0.65 AND y = 0) AS tn1,
   avg({_LOSS}) AS log_loss FROM s GROUP BY model_id),
r AS (SELECT *, coalesce(tp1 / nullif(tp1 + fp1, 0), 0) AS prec, coalesce(tp1 / nullif(tp1 + fn1, 0), 0) AS rec FROM k)
SELECT r.model_id, coalesce((tp1 + tn1) / nullif(tp1 + fp1 + fn1 + tn1, 0), 0) AS accuracy, prec AS precision,
  rec AS recall, coalesce(2.0 * prec * rec / nullif(prec + rec, 0), 0) AS f1, auc.roc_auc, r.log_loss
FROM r LEFT JOIN auc USING (model_id)
"""

APPLY_THRESHOLD_SQL = """
SELECT application_id, batch_id, model_id, any_value(predicted_probability_approved) AS predicted_probability_approved,
  CAST(CASE WHEN any_value(predicted_probability_approved) IS NULL THEN NULL
            WHEN any_value(predicted_probability_approved) >= 0.65 THEN 1 ELSE 0 END AS INTEGER) AS predicted_label_custom_threshold,
  CAST(0.65 AS DOUBLE) AS custom_threshold
FROM prediction_log GROUP BY application_id, batch_id, model_id
"""

SCORE_HISTOGRAM_BY_MODEL_SQL = """
WITH lg AS (SELECT application_id, batch_id, model_id, any_value(predicted_probability_approved) AS p
       FROM prediction_log WHERE predicted_probability_approved IS NOT NULL GROUP BY ALL),
c AS (SELECT model_id, CAST(least(floor(p * 20.0), 19) AS INTEGER) AS bin, count(*) AS n FROM lg GROUP BY ALL),
t AS (SELECT model_id, sum(n) AS total FROM c GROUP BY model_id)
SELECT t.model_id, CAST(b.bin AS INTEGER) AS bin, b.bin / 20.0 AS bin_start, CAST(coalesce(c.n, 0) AS BIGINT) AS count,
  coalesce(c.n, 0) / t.total AS share
FROM t, range(20) b(bin) LEFT JOIN c ON c.model_id = t.model_id AND c.bin = b.bin
"""

MODEL_METRICS_BY_BATCH_SQL = f"""WITH {_SCORED},
pts AS (SELECT model_id, batch_id, p, CAST(sum(y) AS BIGINT) AS pos, CAST(sum(1 - y) AS BIGINT) AS neg FROM s GROUP BY ALL),
cur AS (SELECT *, sum(pos) OVER (PARTITION BY model_id, batch_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
   sum(pos) OVER (PARTITION BY model_id, batch_id) AS tot_pos, sum(neg) OVER (PARTITION BY model_id, batch_id) AS tot_neg FROM pts),
auc AS (SELECT model_id, batch_id, any_value(tot_pos) AS tot_pos, any_value(tot_neg) AS tot_neg,
   CASE WHEN any_value(tot_pos) > 0 AND any_value(tot_neg) > 0
        THEN sum(neg * (2 * tp - pos)) / 2.0 / (any_value(tot_pos) * any_value(tot_neg)) END AS roc_auc
   FROM cur GROUP BY ALL),
ll AS (SELECT model_id, batch_id, avg({_LOSS}) AS log_loss FROM s GROUP BY ALL),
up AS (SELECT batch_id, any_value(uploaded_at) AS uploaded_at FROM scoring_batches GROUP BY batch_id)
SELECT auc.model_id, auc.batch_id, up.uploaded_at, CAST(tot_pos + tot_neg AS BIGINT) AS rows, CAST(tot_pos AS BIGINT) AS positives,
  roc_auc, ll.log_loss
FROM auc JOIN ll USING (model_id, batch_id) JOIN up USING (batch_id)
"""

PREDICTION_SUMMARY_SQL = f"""
WITH lg AS (SELECT application_id, batch_id, model_id, any_value(predicted_probability_approved) AS p
       FROM prediction_log WHERE predicted_probability_approved IS NOT NULL GROUP BY ALL),
up AS (SELECT application_id, batch_id, any_value(loan_approved) AS y FROM scoring_batches GROUP BY ALL),
s AS (SELECT lg.batch_id, lg.model_id, lg.p, up.y FROM lg JOIN up USING (application_id, batch_id)),
pts AS (SELECT batch_id, model_id, p, CAST(sum(y) AS BIGINT) AS pos, CAST(sum(1 - y) AS BIGINT) AS neg FROM s WHERE y IS NOT NULL GROUP BY ALL),
cur AS (SELECT *, sum(pos) OVER (PARTITION BY batch_id, model_id ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
   sum(pos) OVER (PARTITION BY batch_id, model_id) AS tot_pos, sum(neg) OVER (PARTITION BY batch_id, model_id) AS tot_neg FROM pts),
auc AS (SELECT batch_id, model_id,
   CASE WHEN any_value(tot_pos) > 0 AND any_value(tot_neg) > 0
        THEN sum(neg * (2 * tp - pos)) / 2.0 / (any_value(tot_pos) * any_value(tot_neg)) END AS roc_auc
   FROM cur GROUP BY ALL),
k AS (SELECT batch_id, model_id, count(*) AS n, bool_or(y IS NOT NULL) AS has_labels,
   avg(CASE WHEN p >= 0.65 THEN 1.0 ELSE 0.0 END) AS approve_rate, avg(p) AS mean_probability,
   count(*) FILTER (WHERE p >= 0.65 AND y = 1) AS tp1, count(*) FILTER (WHERE p >= 0.65 AND y = 0) AS fp1,
   count(*) FILTER (WHERE p < 0.65 AND y = 1) AS fn1, count(*) FILTER (WHERE p < 0.65 AND y = 0) AS tn1,
   avg({_LOSS}) FILTER (WHERE y IS NOT NULL) AS log_loss FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(tp1 / nullif(tp1 + fp1, 0), 0) AS prec, coalesce(tp1 / nullif(tp1 + fn1, 0), 0) AS rec FROM k)
SELECT r.batch_id, r.model_id, CAST(n AS BIGINT) AS rows, CAST(0.65 AS DOUBLE) AS threshold, has_labels, approve_rate,
  1 - approve_rate AS deny_rate, mean_probability,
  CASE WHEN has_labels THEN coalesce((tp1 + tn1) / nullif(tp1 + fp1 + fn1 + tn1, 0), 0) END AS accuracy,
  CASE WHEN has_labels THEN prec END AS precision, CASE WHEN has_labels THEN rec END AS recall,
  CASE WHEN has_labels THEN coalesce(2.0 * prec * rec / nullif(prec + rec, 0), 0) END AS f1,
  CASE WHEN has_labels THEN auc.roc_auc END AS roc_auc, CASE WHEN has_labels THEN r.log_loss END AS log_loss
FROM r LEFT JOIN auc USING (batch_id, model_id)
"""

LEADERBOARD_SQL = f"""WITH {_SCORED}, {_CURVE}, {_POINTS},
atf AS (SELECT cur.*, CASE WHEN tot_neg > 0 THEN fp / tot_neg END AS e0, CASE WHEN tot_pos > 0 THEN (tot_pos - tp) / tot_pos END AS e1
       FROM cur JOIN best ON cur.model_id = best.model_id AND cur.p = best.max_f1_threshold),
pr AS (SELECT model_id, CASE WHEN any_value(tot_pos) > 0 THEN sum(pos / tot_pos * (tp / (tp + fp) +
         CASE WHEN (tp - pos) + (fp - neg) = 0 THEN tp / (tp + fp) ELSE (tp - pos) / ((tp - pos) + (fp - neg)) END) / 2.0) END AS aucpr
       FROM cur GROUP BY model_id),
ls AS (SELECT model_id, avg({_LOSS}) AS logloss, avg((y - p) * (y - p)) AS mse FROM s GROUP BY model_id),
allm AS (SELECT auc.model_id, mc.family, auc.roc_auc AS auc, ls.logloss, pr.aucpr, (atf.e0 + atf.e1) / 2.0 AS mean_per_class_error,
   sqrt(ls.mse) AS rmse, ls.mse
   FROM auc JOIN ls USING (model_id) JOIN pr USING (model_id) LEFT JOIN atf USING (model_id)
   LEFT JOIN model_catalog mc ON mc.model_id = auc.model_id),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, model_id) AS INTEGER) AS rank FROM allm)
SELECT rank, model_id, family, auc, logloss, aucpr, mean_per_class_error, rmse, mse FROM ranked WHERE rank <= 10
"""

# -------------------------------------------------------------------- queries


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(spark, data_dir, "scoring_batches")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    log, batches = _tables(spark, data_dir)
    return V.scored_rows(log, batches)


def roc_auc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each logged model against actual outcomes."""
    auc = V.auc_from_curve(V.curve(scored(spark, data_dir), ["model_id"]), ["model_id"])
    return auc.select("model_id", (F.col("tot_pos") + F.col("tot_neg")).cast("bigint").alias("rows"),
                      F.col("tot_pos").cast("bigint").alias("positives"), "roc_auc")


def pr_auc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve of each logged model."""
    cur = V.curve(scored(spark, data_dir), ["model_id"])
    pr = V.pr_auc_from_curve(cur, ["model_id"])
    n = cur.groupBy("model_id").agg(F.first(F.col("tot_pos") + F.col("tot_neg")).cast("bigint").alias("rows"))
    return n.join(pr, "model_id").select("model_id", "rows", "pr_auc")


def probability_losses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss, mean squared error and its root per logged model."""
    return V.probability_losses(scored(spark, data_dir)).select("model_id", "rows", "log_loss", "mse", "rmse")


def best_threshold_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best accuracy, precision, recall, F1 and lowest mean per-class error, each at its own threshold."""
    return V.best_threshold_metrics(V.curve(scored(spark, data_dir), ["model_id"]))


def confusion_at_max_f1_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and per-class error at each model's F1-maximising threshold."""
    return V.confusion_at_max_f1(V.curve(scored(spark, data_dir), ["model_id"]))


def threshold_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 at 0.65 with AUC and log loss, per model."""
    return V.threshold_metrics(scored(spark, data_dir))


def apply_threshold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve / deny decisions at 0.65 for every distinct logged score."""
    log, _ = _tables(spark, data_dir)
    distinct = V.distinct_log(log, scored_only=False)
    return V.apply_threshold(distinct).select(
        "application_id", "batch_id", "model_id", C.PROBABILITY, C.PREDICTED_LABEL, C.THRESHOLD_COLUMN
    )


def score_histogram_by_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of logged approval probabilities per model in twenty equal bins."""
    log, _ = _tables(spark, data_dir)
    return V.score_histogram(V.distinct_log(log))


def model_metrics_by_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged model's AUC and log loss, upload by upload."""
    log, batches = _tables(spark, data_dir)
    s = V.scored_rows(log, batches)
    g = ["model_id", "batch_id"]
    auc = V.auc_from_curve(V.curve(s, g), g)
    loss = s.groupBy(*g).agg(F.avg(V.log_loss_term(F.col("y"), F.col("p"))).alias("log_loss"))
    up = batches.groupBy("batch_id").agg(F.min("uploaded_at").alias("uploaded_at"))
    return auc.join(loss, g).join(up, "batch_id").select(
        "model_id", "batch_id", "uploaded_at", (F.col("tot_pos") + F.col("tot_neg")).cast("bigint").alias("rows"),
        F.col("tot_pos").cast("bigint").alias("positives"), "roc_auc", "log_loss",
    )


def prediction_summary(log: DataFrame, batches: DataFrame, t: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Per (batch, model): volume, decision rates, mean score, and quality where outcomes are known."""
    uploads = V.upload_rows(batches)
    rows = V.distinct_log(log).join(uploads, ["application_id", "batch_id"]).select(
        "batch_id", "model_id", F.col(C.PROBABILITY).alias("p"), F.col(C.TARGET).cast("int").alias("y")
    )
    return summarise_scores(rows, ["batch_id", "model_id"], t)


def summarise_scores(rows: DataFrame, g: list[str], t: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Per group of scores ``p`` with outcomes ``y``: volume, decision rates, mean score, and quality where outcomes are known."""
    y, p = F.col("y"), F.col("p")
    pred = p >= F.lit(t)
    base = rows.groupBy(*g).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.max(y.isNotNull()).alias("has_labels"),
        F.avg(pred.cast("double")).alias("approve_rate"),
        F.avg(p).alias("mean_probability"),
        F.count_if(pred & (y == 1)).alias("TP"),
        F.count_if(pred & (y == 0)).alias("FP"),
        F.count_if(~pred & (y == 1)).alias("FN"),
        F.count_if(~pred & (y == 0)).alias("TN"),
        F.avg(F.when(y.isNotNull(), V.log_loss_term(y, p))).alias("_ll"),
    )
    labelled = rows.filter(y.isNotNull())
    auc = V.auc_from_curve(V.curve(labelled, g), g).select(*g, "roc_auc")
    r = V.rates_from_counts(F.col("TP"), F.col("FP"), F.col("FN"), F.col("TN"))
    known = F.col("has_labels")
    return null_safe_join(base, auc, g, "left").select(
        *g, "rows", F.lit(float(t)).alias("threshold"), "has_labels", "approve_rate",
        (F.lit(1.0) - F.col("approve_rate")).alias("deny_rate"), "mean_probability",
        *[F.when(known, r[m]).alias(m) for m in ["accuracy", "precision", "recall", "f1"]],
        F.when(known, F.col("roc_auc")).alias("roc_auc"),
        F.when(known, F.col("_ll")).alias("log_loss"),
    )


def prediction_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and model: volume, approve / deny rates, mean score and quality metrics."""
    log, batches = _tables(spark, data_dir)
    return prediction_summary(log, batches)


def leaderboard(s: DataFrame, catalog: DataFrame, top: int | None = 10) -> DataFrame:
    """Models ranked by AUC (ties by id, NULL last) with the standard metrics; the ``top`` rows, or all."""
    g = ["model_id"]
    cur = V.curve(s, g)
    auc = V.auc_from_curve(cur, g).select("model_id", F.col("roc_auc").alias("auc"))
    pr = V.pr_auc_from_curve(cur, g).select("model_id", F.col("pr_auc").alias("aucpr"))
    conf = V.confusion_at_max_f1(cur, g).groupBy("model_id").agg(
        F.when(F.count("error") == 2, F.avg("error")).alias("mean_per_class_error")  # null where a class has no rows
    )
    losses = V.probability_losses(s).select("model_id", F.col("log_loss").alias("logloss"), "rmse", "mse")
    fam = catalog.select("model_id", "family").dropDuplicates(["model_id"])
    allm = auc.join(losses, "model_id").join(pr, "model_id").join(conf, "model_id", "left").join(F.broadcast(fam), "model_id", "left")
    # One row per model: a single-partition window over the aggregate is intended.
    w = Window.partitionBy().orderBy(F.col("auc").desc_nulls_last(), F.col("model_id").asc())
    ranked = allm.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked if top is None else ranked.filter(F.col("rank") <= top)).select(
        "rank", "model_id", "family", "auc", "logloss", "aucpr", "mean_per_class_error", "rmse", "mse"
    )


def leaderboard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logged models by AUC, write the leaderboard table and return it."""
    board = leaderboard(scored(spark, data_dir), read_table(spark, data_dir, "model_catalog"))
    path = scratch_path(spark, "leaderboard")
    board.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
