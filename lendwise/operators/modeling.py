"""Approval models with Spark MLlib.

A model is a ``PipelineModel``: category indexers and one-hot encoders,
median imputation of measures, vector assembly (and scaling for the
network), the classifier, and a prior-correction stage.  Training balances
the classes by row weights; the last stage maps the balanced score q back to the true
approval share pi of the training rows:
``q pi / (q pi + (1 - q)(1 - pi))``.  Encoders and class weights are
always fitted on the training rows only, so the same saved folder scores
new uploads with identical results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import columns as C
from lendwise.operators.network import fit_network
from lendwise.operators.sampling import fold_of
from lendwise.session import materialize, scratch_path

LABEL = "label"
WEIGHT = "weight"
SCORE = "probability_approved"

# Measures and codes available both in the feature table and in uploaded
# batches, so that a trained model can score uploads.
NUMERIC_FEATURES = C.MEASURES + list(C.LOG_FEATURES.values()) + [C.RATIO_FEATURE, C.CO_FLAG]
CATEGORICAL_FEATURES = [
    "state_code", "county_code", "conforming_loan_limit", "loan_type", "loan_purpose", "lien_status",
    "open_end_line_of_credit", "business_or_commercial_purpose", "occupancy_type", "applicant_credit_score_type",
    "co_applicant_credit_score_type", "applicant_age", "co_applicant_age",
]
# Categories with few levels, used by the network next to the measures.
HIGH_CARDINALITY = ["state_code", "county_code"]
LOW_CARDINALITY = [c for c in CATEGORICAL_FEATURES if c not in HIGH_CARDINALITY]
# Categories with thousands of levels, which trees take as one number.
RANKED = [*HIGH_CARDINALITY, "derived_msa_md"]
TREE_FAMILIES = ("boosted_trees", "random_forest", "randomized_trees")


class PriorCorrection(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Map a class-balanced score back to the training approval share."""

    prior = Param(Params._dummy(), "prior", "approval share of the training rows", typeConverter=TypeConverters.toFloat)
    inputCol = Param(Params._dummy(), "inputCol", "class probabilities", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, prior: float = 0.5, inputCol: str = "probability", outputCol: str = SCORE):
        super().__init__()
        self._setDefault(prior=0.5, inputCol="probability", outputCol=SCORE)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pi = float(self.getOrDefault(self.prior))
        q = vector_to_array(F.col(self.getOrDefault(self.inputCol))).getItem(1)
        num = q * F.lit(pi)
        p = num / (num + (F.lit(1.0) - q) * F.lit(1.0 - pi))
        p = F.when(num + (F.lit(1.0) - q) * F.lit(1.0 - pi) == 0, q).otherwise(p)
        return dataset.withColumn(self.getOrDefault(self.outputCol), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col(C.TARGET).cast("double"))


def class_counts(df: DataFrame) -> tuple[int, int]:
    """(rows, approved rows) of a labelled frame, one aggregate."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(C.TARGET).cast("long")).alias("pos")).first()
    return int(row["n"] or 0), int(row["pos"] or 0)


def balance_weights(df: DataFrame, counts: tuple[int, int] | None = None) -> DataFrame:
    """Add ``weight`` = N / (2 N_c) for each row's class; one class alone gets 0.5."""
    n, pos = counts or class_counts(df)
    neg = n - pos
    w_pos = n / (2.0 * pos) if pos else 0.0
    w_neg = n / (2.0 * neg) if neg else 0.0
    if pos == 0 or neg == 0:
        w_pos = w_neg = 0.5
    return df.withColumn(WEIGHT, F.when(F.col(C.TARGET) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def encoding_stages(numeric: Sequence[str], categorical: Sequence[str], scale: bool = False,
                    ranked: Sequence[str] = (), tag: str = "") -> list:
    """Indexers and one-hot encoders (unseen or NULL get their own slot), median imputation, assembly.

    ``ranked`` categories are indexed by frequency and enter as one number
    each instead of one slot per level: tree models split on the rank, which
    keeps many-valued codes such as counties cheap to search.  ``tag`` ends the
    names of all new columns, so that several encodings fit into one pipeline.
    """
    ranked = [c for c in ranked if c in categorical]
    onehot = [c for c in categorical if c not in ranked]
    idx = [f"{c}__idx{tag}" for c in onehot]
    ohe = [f"{c}__ohe{tag}" for c in onehot]
    rraw = [f"{c}__ridx{tag}" for c in ranked]
    ridx = [f"{c}__rank{tag}" for c in ranked]
    imp = [f"{c}__imp{tag}" for c in numeric]
    stages: list = []
    if onehot:
        stages.append(StringIndexer(inputCols=list(onehot), outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=False, handleInvalid="keep"))
    if ranked:
        stages.append(StringIndexer(inputCols=list(ranked), outputCols=rraw, handleInvalid="keep", stringOrderType="frequencyDesc"))
        # A plain number (no nominal metadata), so trees treat the rank as ordered.
        ranks = ", ".join(f"{a} + 0.0 AS {b}" for a, b in zip(rraw, ridx))
        stages.append(SQLTransformer(statement=f"SELECT *, {ranks} FROM __THIS__"))
    if numeric:
        stages.append(Imputer(inputCols=list(numeric), outputCols=imp, strategy="median"))
    out = f"features_raw{tag}" if scale else f"features{tag}"
    stages.append(VectorAssembler(inputCols=imp + ridx + ohe, outputCol=out, handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol=out, outputCol=f"features{tag}", withMean=False, withStd=True))
    return stages


def numeric_inputs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Measures as doubles (the imputer takes floating point input)."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


@dataclass
class ModelSpec:
    """One candidate model: a family and its settings."""

    name: str
    family: str
    params: dict = field(default_factory=dict)

    def classifier(self, n_inputs: int | None = None) -> Estimator:
        p = dict(self.params)
        if self.family == "linear":
            return LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                                      maxIter=p.get("maxIter", 30), regParam=p.get("regParam", 0.001),
                                      elasticNetParam=p.get("elasticNetParam", 0.0))
        if self.family == "boosted_trees":
            return GBTClassifier(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                                 maxIter=p.get("maxIter", 30), maxDepth=p.get("maxDepth", 5),
                                 stepSize=p.get("stepSize", 0.1), subsamplingRate=p.get("subsamplingRate", 0.8),
                                 seed=p.get("seed", 42))
        # Forests keep the node that each row has reached, instead of walking all trees from their roots at every level.
        if self.family == "random_forest":
            return RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                                          numTrees=p.get("numTrees", 60), maxDepth=p.get("maxDepth", 10),
                                          featureSubsetStrategy=p.get("featureSubsetStrategy", "sqrt"),
                                          bootstrap=True, cacheNodeIds=True, seed=p.get("seed", 42))
        if self.family == "randomized_trees":
            # Every tree sees all rows; fewer candidate features per split.
            return RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT,
                                          numTrees=p.get("numTrees", 60), maxDepth=p.get("maxDepth", 10),
                                          featureSubsetStrategy=p.get("featureSubsetStrategy", "0.1"),
                                          bootstrap=False, subsamplingRate=1.0, cacheNodeIds=True, seed=p.get("seed", 42))
        if self.family == "neural_net":
            hidden = list(p.get("hidden", [16]))
            return MultilayerPerceptronClassifier(featuresCol="features", labelCol=LABEL,
                                                  layers=[int(n_inputs or 1)] + hidden + [2],
                                                  maxIter=p.get("maxIter", 60), blockSize=128, seed=p.get("seed", 42))
        raise ValueError(f"unknown model family {self.family!r}")


DEFAULT_SPECS = {
    "glm": ModelSpec("glm", "linear"),
    "gbm": ModelSpec("gbm", "boosted_trees"),
    "forest": ModelSpec("forest", "random_forest"),
    "xtrees": ModelSpec("xtrees", "randomized_trees"),
    "mlp": ModelSpec("mlp", "neural_net"),
}


def encoding_of(family: str) -> str:
    """Which of the three encodings a family's inputs have."""
    return "scaled" if family == "neural_net" else "ranks" if family in TREE_FAMILIES else "slots"


def fit_encoders(data: DataFrame, encoding: str, numeric: Sequence[str], categorical: Sequence[str] | None = None,
                 tag: str = "") -> PipelineModel:
    """Fit the indexers, imputer and scaler of an encoding on training rows."""
    if categorical is None:
        categorical = LOW_CARDINALITY if encoding == "scaled" else CATEGORICAL_FEATURES
    ranked = RANKED if encoding == "ranks" else ()
    return Pipeline(stages=encoding_stages(numeric, present(data, categorical), scale=encoding == "scaled", ranked=ranked, tag=tag)).fit(data)


def fit_classifier(encoded: DataFrame, spec: ModelSpec, counts: tuple[int, int]) -> list[Transformer]:
    """The classifier, fitted on encoded rows with balanced classes, and its prior correction."""
    n, pos = counts
    if spec.family == "neural_net":
        width = len(encoded.select("features").first()["features"])
        clf = fit_network(balance_weights(encoded, counts), spec.classifier(width), WEIGHT)
    else:
        clf = spec.classifier().fit(balance_weights(encoded, counts))
    return [clf, PriorCorrection(prior=pos / n if n else 0.5)]


def in_small_parts(rows: DataFrame, n: int) -> DataFrame:
    """Deal ``n`` rows into more parts where a part has too many for the memory of one task in a fit."""
    parts = math.ceil(n / MOST_ROWS_PER_TASK)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def fit_model(train: DataFrame, spec: ModelSpec, numeric: Sequence[str] | None = None,
              categorical: Sequence[str] | None = None) -> PipelineModel:
    """Fit encoders, the classifier (classes balanced) and the prior correction on ``train``."""
    numeric = present(train, numeric if numeric is not None else NUMERIC_FEATURES)
    data = with_label(numeric_inputs(train, numeric))
    prep = fit_encoders(data, encoding_of(spec.family), numeric, categorical)
    counts = class_counts(data)
    return PipelineModel(stages=list(prep.stages) + fit_classifier(prep.transform(in_small_parts(data, counts[0])), spec, counts))


def score(model: PipelineModel, df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Append the prior-corrected approval probability; the label is never read."""
    cols = present(df, numeric)
    original = df.columns
    out = model.transform(numeric_inputs(df, cols).withColumns({f"__orig_{c}": F.col(c) for c in cols}))
    # Restore the caller's columns and types; keep only the score.
    restored = out.select(*[F.col(f"__orig_{c}").alias(c) if c in cols else F.col(c) for c in original], F.col(SCORE))
    return restored


def encode_features(train: DataFrame, rows: DataFrame, exclude: Sequence[str] = (C.KEY, "split", C.TARGET, C.ARRIVAL)) -> DataFrame:
    """Numeric feature arrays for ``rows`` with the encoding fitted on ``train``.

    Every column but the excluded ones is a feature: text columns are
    categories, the others numbers.
    """
    feats = [c for c in train.columns if c not in set(exclude)]
    text = {f.name for f in train.schema.fields if isinstance(f.dataType, T.StringType)}
    categorical = [c for c in feats if c in text]
    numeric = [c for c in feats if c not in text]
    prep = Pipeline(stages=encoding_stages(numeric, categorical)).fit(numeric_inputs(train, numeric))
    out = prep.transform(numeric_inputs(rows, numeric))
    return out.select(
        C.KEY, "split", F.col(C.TARGET).cast("double").alias("label"), vector_to_array("features").alias("features")
    )


def fold_scores(folded: DataFrame, spec: ModelSpec, fold: int) -> DataFrame:
    """Fit on every fold but ``fold`` and score ``fold``."""
    model = fit_model(folded.filter(F.col("fold") != fold), spec)
    scored = score(model, folded.filter(F.col("fold") == fold))
    return scored.select(C.KEY, "fold", F.col(C.TARGET).cast("int").alias(C.TARGET), F.col(SCORE).alias("oof_score"))


#: Rows that keep a task busy in a fit; with fewer, starting tasks takes longer than learning.
ROWS_PER_TASK = 50_000
#: Tree fits hold every row's binned features in memory; a task should read no more rows than these.
MOST_ROWS_PER_TASK = 200_000
OUT_OF_FOLD = f"model_id string, family string, {C.KEY} bigint, fold int, {C.TARGET} int, oof_score double"


@dataclass(frozen=True)
class FoldFit:
    """A finished fit: the model, the fold it scored, how many rows it saw, and where the scores are."""

    model_id: str
    family: str
    fold: int
    train_rows: int
    test_rows: int
    path: str


def encoded_rows(data: DataFrame, encoders: PipelineModel, rows: int, *keep: str, features: str = "features") -> DataFrame:
    """Encode rows once for several fits and write them in as many parts as their number asks for."""
    encoded = encoders.transform(data).select(C.KEY, *keep, C.TARGET, LABEL, F.col(features).alias("features"))
    return materialize(encoded.coalesce(max(1, math.ceil(rows / ROWS_PER_TASK))), "encoded-rows")


def search_fits(folded: DataFrame, specs: Sequence[ModelSpec], k: int, parallelism: int,
                finished: Sequence[FoldFit] = (), keep: Callable[[FoldFit], None] | None = None) -> list[FoldFit]:
    """Fit every candidate on all folds but one and score that one, for each of the k folds.

    The rows of a fold are encoded once for all candidates that share an
    encoding, and written.  The fits are independent and run as concurrent jobs.
    Those in ``finished`` are not repeated; ``keep`` is told of each new one.
    """
    numeric = present(folded, NUMERIC_FEATURES)
    data = with_label(numeric_inputs(folded, numeric))
    known = {(f.model_id, f.fold): f for f in finished}
    wanted = [(spec, fold) for spec in specs for fold in range(k)]
    missing = [(spec, fold) for spec, fold in wanted if (spec.name, fold) not in known]
    sizes = {r["fold"]: (r["n"], r["pos"]) for r in data.groupBy("fold").agg(F.count("*").alias("n"), F.sum(C.TARGET).cast("long").alias("pos")).collect()}
    total, approved = (sum(x) for x in zip(*sizes.values()))

    def encode(encoding: str, fold: int) -> DataFrame:
        return encoded_rows(data, fit_encoders(data.filter(F.col("fold") != fold), encoding, numeric), total, "fold")

    inputs = sorted({(encoding_of(spec.family), fold) for spec, fold in missing})
    encoded = dict(zip(inputs, run_parallel([lambda i=i: encode(*i) for i in inputs], parallelism)))
    root = scratch_path(folded.sparkSession, "search")

    def fit(spec: ModelSpec, fold: int) -> FoldFit:
        rows = encoded[encoding_of(spec.family), fold]
        n, pos = sizes.get(fold, (0, 0))
        clf, correction = fit_classifier(rows.filter(F.col("fold") != fold), spec, (total - n, approved - pos))
        scores = correction.transform(clf.transform(rows.filter(F.col("fold") == fold))).select(
            F.lit(spec.name).alias("model_id"), F.lit(spec.family).alias("family"), C.KEY, "fold",
            F.col(C.TARGET).cast("int").alias(C.TARGET), F.col(SCORE).alias("oof_score"),
        )
        done = FoldFit(spec.name, spec.family, fold, total - n, n, f"{root}/{spec.name}-{fold}")
        scores.write.parquet(done.path)
        if keep:
            keep(done)
        return done

    # The slowest family starts first, so that no long fit is left alone at the end.
    order = sorted(missing, key=lambda x: x[0].family != "boosted_trees")
    for done in run_parallel([lambda s=s, f=f: fit(s, f) for s, f in order], parallelism):
        known[done.model_id, done.fold] = done
    return [known[spec.name, fold] for spec, fold in wanted]


def search_scores(folded: DataFrame, specs: Sequence[ModelSpec], k: int, parallelism: int) -> DataFrame:
    """Out-of-fold scores of every candidate: model_id, family, key, fold, label and oof_score."""
    return out_of_fold(folded, search_fits(folded, specs, k, parallelism))


def out_of_fold(folded: DataFrame, fits: Sequence[FoldFit]) -> DataFrame:
    return folded.sparkSession.read.schema(OUT_OF_FOLD).parquet(*[f.path for f in fits])


def run_parallel(tasks: list, parallelism: int) -> list:
    """Run independent fits as concurrent Spark jobs (as MLlib's own tuning does)."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))


def cross_validate(train: DataFrame, spec: ModelSpec, k: int = 5, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Out-of-fold approval scores: one per row, from a model fitted on the other folds."""
    folded = train.withColumn("fold", fold_of(F.col(C.KEY), k, seed))
    parts = run_parallel([lambda f=f: fold_scores(folded, spec, f) for f in range(k)], parallelism)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
