"""Model training jobs over the feature table.

The feature table (written once per run) carries ``split``: 'holdout' rows
are kept out of every fit and only scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.operators import evaluation as V
from lendwise.operators import modeling as M
from lendwise.operators import sampling
from lendwise.plans import common
from lendwise.session import scratch_path
from lendwise.sources.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.features_table(spark, data_dir)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).filter(F.col("split") == "train")


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).filter(F.col("split") == "holdout")


def encode_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature arrays and labels for train and holdout rows, fitted on train rows."""
    feats = _features(spark, data_dir)
    return M.encode_features(feats.filter(F.col("split") == "train"), feats)


def balance_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights giving approved and denied training rows equal total weight."""
    return M.balance_weights(_train(spark, data_dir)).select(
        C.KEY, F.col(C.TARGET).cast("int").alias(C.TARGET), F.col(M.WEIGHT).alias("weight")
    )


def cross_validate_query(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold out-of-fold approval scores from the linear model."""
    return M.cross_validate(_train(spark, data_dir), M.DEFAULT_SPECS["glm"], k)


def fit_and_score_holdout(spark: SparkSession, data_dir: str, spec: M.ModelSpec) -> DataFrame:
    model = M.fit_model(_train(spark, data_dir), spec)
    scored = M.score(model, _holdout(spark, data_dir))
    return scored.select(C.KEY, F.col(C.TARGET).cast("int").alias(C.TARGET), F.col(M.SCORE).alias("probability"))


def train_glm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial linear approval model, classes balanced, holdout scored with corrected priors."""
    return fit_and_score_holdout(spark, data_dir, M.DEFAULT_SPECS["glm"])


def train_gbm_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted tree approval model scored on the holdout."""
    return fit_and_score_holdout(spark, data_dir, M.DEFAULT_SPECS["gbm"])


def train_random_forest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bagged random forest approval model scored on the holdout."""
    return fit_and_score_holdout(spark, data_dir, M.DEFAULT_SPECS["forest"])


def train_randomized_forest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """More randomised forest (all rows per tree, few features per split) scored on the holdout."""
    return fit_and_score_holdout(spark, data_dir, M.DEFAULT_SPECS["xtrees"])


def train_neural_net_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network on scaled features scored on the holdout."""
    return fit_and_score_holdout(spark, data_dir, M.DEFAULT_SPECS["mlp"])


# ------------------------------------------------------------------ search


#: Settings of the candidates of each family; the first of each are the family's defaults.
SEARCH_SETTINGS = {
    "linear": [{}, {"regParam": 0.01}, {"regParam": 0.1}, {"elasticNetParam": 0.5}],
    "boosted_trees": [{}] + [{"maxDepth": d, "stepSize": s, "maxIter": 20} for d, s in ((3, 0.3), (4, 0.2), (6, 0.1))],
    "random_forest": [{}, {"maxDepth": 6}, {"maxDepth": 8, "numTrees": 30}, {"maxDepth": 4}],
    "randomized_trees": [{}, {"maxDepth": 6}, {"maxDepth": 8, "numTrees": 30}, {"maxDepth": 4}],
    "neural_net": [{}, {"hidden": [8]}, {"hidden": [32]}, {"hidden": [16, 8]}],
}


def search_specs(max_models: int = 20) -> list[M.ModelSpec]:
    """The first ``max_models`` candidates: the defaults of each family, then the next settings of each, and so on."""
    turns = zip(*([M.ModelSpec(f"{family}_{i}", family, p) for i, p in enumerate(settings, 1)] for family, settings in SEARCH_SETTINGS.items()))
    specs = [spec for turn in turns for spec in turn]
    if max_models > len(specs):
        raise ValueError(f"there are {len(specs)} candidates, not {max_models}")
    return specs[:max_models]


def model_search(train: DataFrame, specs: list[M.ModelSpec], k: int = 5, parallelism: int = 8) -> tuple[DataFrame, dict[str, M.ModelSpec]]:
    """Cross-validate every candidate; out-of-fold scores of all models in one long table."""
    folded = train.withColumn("fold", sampling.fold_of(F.col(C.KEY), k))
    return M.search_scores(folded, specs, k, parallelism), {s.name: s for s in specs}


def rank_models(oof: DataFrame) -> DataFrame:
    """Leaderboard of cross-validated models by out-of-fold AUC."""
    s = oof.select("model_id", F.col("oof_score").alias("p"), F.col(C.TARGET).alias("y"), F.lit(0).alias("batch_id"))
    catalog = oof.select("model_id", "family").distinct()
    from lendwise.plans.evaluation import leaderboard

    return leaderboard(s, catalog, top=None)


def model_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty candidates of five families, cross-validated in five folds, ranked by AUC and written."""
    oof, _ = model_search(_train(spark, data_dir), search_specs())
    return common.materialize(rank_models(oof), "search-ranking")


# ---------------------------------------------------------------- stacking

# Two boosted models, so that the best of each family are fewer than all.
STACK_BASES = [*(M.DEFAULT_SPECS[n] for n in ("glm", "gbm", "forest", "xtrees")), M.ModelSpec("gbm_shallow", "boosted_trees", {"maxDepth": 3})]


def stacked_ensemble(train: DataFrame, holdout: DataFrame, specs: list[M.ModelSpec], k: int = 5) -> DataFrame:
    """'all' and 'best_of_family' stacks: logistic meta-models on out-of-fold base scores."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    oof, by_name = model_search(train, specs, k)
    board = common.materialize(rank_models(oof))
    best_of_family = [r["model_id"] for r in board.orderBy("rank").collect() if r["auc"] is not None]
    seen, best = set(), []
    for name in best_of_family:
        fam = by_name[name].family
        if fam not in seen:
            seen.add(fam)
            best.append(name)
    names = [s.name for s in specs]
    wide_oof = oof.groupBy(C.KEY, "fold", C.TARGET).pivot("model_id", names).agg(F.first("oof_score"))
    # Base models refitted on all training rows score the holdout.
    refits = M.run_parallel([lambda s=spec: M.fit_model(train, s) for spec in specs], 4)
    scored_parts = [M.score(model, holdout).select(C.KEY, F.lit(spec.name).alias("model_id"), F.col(M.SCORE).alias("s"))
                    for spec, model in zip(specs, refits)]
    scored = scored_parts[0]
    for p in scored_parts[1:]:
        scored = scored.unionByName(p)
    wide_hold = scored.groupBy(C.KEY).pivot("model_id", names).agg(F.first("s"))
    wide_hold = holdout.select(C.KEY, C.TARGET).join(wide_hold, C.KEY)
    out = []
    for stack, members in (("all", names), ("best_of_family", best)):
        asm = VectorAssembler(inputCols=members, outputCol="features", handleInvalid="keep")
        meta = LogisticRegression(featuresCol="features", labelCol=M.LABEL, maxIter=100, regParam=0.0)
        fit = meta.fit(asm.transform(wide_oof.withColumn(M.LABEL, F.col(C.TARGET).cast("double"))))
        pred = fit.transform(asm.transform(wide_hold))
        out.append(pred.select(F.lit(stack).alias("stack"), C.KEY, F.col(C.TARGET).cast("int").alias(C.TARGET),
                               _approval_probability(pred).alias("probability")))
    return out[0].unionByName(out[1])


def _approval_probability(df: DataFrame):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability")).getItem(1)


def stacked_ensemble_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacks over the linear, boosted, forest and randomised-forest base models."""
    return stacked_ensemble(_train(spark, data_dir), _holdout(spark, data_dir), STACK_BASES)


# --------------------------------------------------------------- persistence


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_roundtrip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a trained model with its encoders and prior, reload it, score the holdout with both."""
    model = M.fit_model(_train(spark, data_dir), M.DEFAULT_SPECS["glm"])
    path = scratch_path(spark, "model")
    save_model(model, path)
    loaded = load_model(path)
    hold = _holdout(spark, data_dir)
    # Both copies score the same rows in one pass: no join, and copies of one
    # id never need pairing.
    saved = M.score(model, hold).withColumnRenamed(M.SCORE, "score_saved")
    both = M.score(loaded, saved).withColumnRenamed(M.SCORE, "score_loaded")
    return both.select(C.KEY, "score_saved", "score_loaded")


def score_batches(spark: SparkSession, model_path: str, uploads: DataFrame, out_path: str, t: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Load the saved model, score every upload row, attach decisions, write the scored table."""
    model = load_model(model_path)
    scored = M.score(model, uploads).withColumnRenamed(M.SCORE, C.PROBABILITY)
    scored = V.apply_threshold(scored, t)
    scored.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an approval model, then score all uploaded batches with the saved copy.

    The linear model is used: with balanced weights and the prior correction
    its scores stay calibrated to the training approval share.
    """
    model = M.fit_model(_train(spark, data_dir), M.DEFAULT_SPECS["glm"])
    root = scratch_path(spark, "score_batch")
    save_model(model, f"{root}/model")
    out = score_batches(spark, f"{root}/model", read_table(spark, data_dir, "scoring_batches"), f"{root}/scored")
    return out.select("application_id", "batch_id", C.TARGET, C.PROBABILITY, C.PREDICTED_LABEL, C.THRESHOLD_COLUMN)


# ------------------------------------------------------------ sampling jobs


def sample_cap_query(spark: SparkSession, data_dir: str, n: int = 300_000) -> DataFrame:
    """Training rows capped at n by uniform sampling, only when there are more."""
    return sampling.sample_cap(_train(spark, data_dir), n).select(C.KEY, C.TARGET, "loan_amount", "income")


def train_test_split_query(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Repeatable per-id split of training rows into train and test parts."""
    return sampling.split_ratio(_train(spark, data_dir), ratio).select(C.KEY, "part")


# --------------------------------------------------------------- end to end


def training_run(spark: SparkSession, data_dir: str, out_dir: str, holdout: int | None = None,
                 cap: int | None = 300_000, max_models: int = 20, folds: int = 5, ratio: float = 0.8) -> DataFrame:
    """Clean, filter, derive features, search models with cross-validation, rank them,
    evaluate the leader on a test split and save it.  Returns the leaderboard with the
    leader's test metrics."""
    feats = common.features_table(spark, data_dir, holdout)
    train = sampling.sample_cap(feats.filter(F.col("split") == "train"), cap)
    parts = sampling.split_ratio(train, ratio)
    fit_rows = common.materialize(parts.filter(F.col("part") == "train").drop("part"), "fit_rows")
    test_rows = parts.filter(F.col("part") == "test").drop("part")
    oof, by_name = model_search(fit_rows, search_specs(max_models), folds)
    board = rank_models(oof)
    board.write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    board = spark.read.parquet(f"{out_dir}/leaderboard")
    leader = board.orderBy("rank").first()["model_id"]
    model = M.fit_model(fit_rows, by_name[leader])
    save_model(model, f"{out_dir}/leader_model")
    # Scored once and written: every test metric below reads the same scores.
    tested = common.materialize(
        M.score(model, test_rows).select(F.lit(leader).alias("model_id"), F.lit(0).alias("batch_id"),
                                         F.col(M.SCORE).alias("p"), F.col(C.TARGET).cast("int").alias("y")),
        "test_scores",
    )
    test = V.threshold_metrics(tested, C.DEFAULT_THRESHOLD).select(
        "model_id", F.col("roc_auc").alias("test_auc"), F.col("log_loss").alias("test_logloss"),
        F.col("accuracy").alias("test_accuracy"), F.col("f1").alias("test_f1"),
    )
    best = V.best_threshold_metrics(V.curve(tested, ["model_id"])).select("model_id", F.col("max_f1").alias("test_max_f1"),
                                                                         F.col("max_f1_threshold").alias("test_max_f1_threshold"))
    return board.join(test.join(best, "model_id"), "model_id", "left").orderBy("rank")


def train_approval_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end training run: search, test metrics of the leader, saved model."""
    return training_run(spark, data_dir, scratch_path(spark, "training_run"))
