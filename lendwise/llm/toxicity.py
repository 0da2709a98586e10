"""Toxicity scores by a linear classifier of character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lendwise.llm.storage import written
from lendwise.llm.text_arrays import text_slices
from lendwise.sources.tables import read_table

#: Lengths of the character n-grams, in bytes, and the number of hashed features.
SIZES = (4, 5, 6)
FEATURES = 1 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def ngram_features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature of every distinct n-gram of each text, of the ``wanted`` features only if given."""
    small = _LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    pairs = []
    for n in SIZES:
        places = len(small) - n + 1
        if places <= 0:
            continue
        h = np.full(places, n, dtype=np.uint32)
        for k in range(n):
            h = (h ^ small[k : k + places]) * np.uint32(0x01000193)
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        feature = (h >> np.uint32(12)).astype(np.int64)
        inside = row[:places] == row[n - 1 :]
        if wanted is not None:
            inside &= wanted[feature]
        pairs.append(row[:places][inside] * FEATURES + feature[inside])
    found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, dtype=np.int64)
    return found // FEATURES, found % FEATURES


@dataclass
class ToxicityModel:
    """A weight for each feature (most are 0) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, text: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
        """Add a score from 0 to 1 for every whole text to the given columns, or to all but the text.

        A null or empty text has no features and gets the intercept's score.  Rows
        that repeat are scored each time; an empty table gives no rows; a column
        that has the name of the score is replaced.
        """

        docs = docs.select([c for c in docs.columns if c == text or c != name])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = self.weights != 0
            for batch in batches:
                scores = [np.zeros(0)]
                for first, end, data, offsets in text_slices(batch.column(at)):
                    row, feature = ngram_features(data, offsets, wanted)
                    scores.append(np.bincount(row, weights=self.weights[feature], minlength=end - first))
                total = np.concatenate(scores) + self.intercept
                columns = [c for i, c in enumerate(batch.columns) if keep_text or i != at]
                columns.append(pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500)))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        at = docs.columns.index(text)
        fields = [f for i, f in enumerate(docs.schema.fields) if keep_text or i != at]
        schema = StructType([*fields, StructField(name, DoubleType())])
        return docs.mapInArrow(run, schema)


def best_cut(margins: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """Half-way between two margins: the cut with the best balance of precision and recall (F1)."""
    order = np.argsort(-margins, kind="stable")
    hits, flagged = np.cumsum((weight * toxic)[order]), np.cumsum(weight[order])
    ordered = np.append(margins[order], margins.min() - 1)
    ends = ordered[:-1] > ordered[1:]  # equal margins are flagged together
    best = int(np.argmax(np.where(ends, 2 * hits / (flagged + (weight * toxic).sum()), -1)))
    return float(ordered[best] + ordered[best + 1]) / 2


def texts_with_features(rows: DataFrame, folds: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The features that at least ``least`` texts have, ascending, and how many texts of each fold and class have them.

    Most features are rarer and enter no fit, so they stay on the executors.
    """
    have = [F.count_if((F.col("fold") == f) & (F.col("toxic") == v)) for f in range(folds) for v in (0, 1)]
    each = rows.select("toxic", "fold", F.explode("features").alias("feature")).groupBy("feature")
    counts = each.agg(F.count("*").alias("n"), *[c.cast("int").alias(f"c{i}") for i, c in enumerate(have)]).filter(F.col("n") >= least).drop("n").toArrow()
    features = counts["feature"].to_numpy()
    order = np.argsort(features)
    texts_with = np.array([c.to_numpy()[order] for c in counts.columns[1:]], dtype=np.int32)
    return features[order], texts_with.reshape(folds, 2, len(features))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fit_rows: int = 6_000,
    kept: int = 1 << 14,
    least: int = 4,
    penalty: float = 0.01,
    folds: int = 4,
    decision: float = 0.7,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on at most ``fit_rows`` labelled texts of each class.

    The rows are drawn by a hash of their key and weigh as much as their class
    has labelled rows.  Each feature that ``least`` of them have is worth the
    logarithm of how much more often toxic texts have it than others; the
    ``kept`` features with the clearest ratios enter a logistic regression with
    that value.  A text that no fit has seen scores lower than one it has, so the
    same is done without each of ``folds`` parts in turn, and the scores are set
    so that ``decision`` separates the classes best on texts left out.

    Labels other than 0 and 1, and null keys, are ignored.  When a class has no
    rows the model gives every text the share of toxic labels, or 0.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).filter("toxic in (0, 1) and key is not null")
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        share = 1.0 if sizes.get(1) else 0.0
        return ToxicityModel(np.zeros(FEATURES), 500.0 if share else -500.0)
    drawn = [known.filter(F.col("toxic") == v).orderBy(F.xxhash64("key"), "key").limit(fit_rows) for v in (0, 1)]
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "key")
    texts = texts.select("key", "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int").alias("fold"))  # copies share a fold

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                row, feature = ngram_features(data, offsets)
                bounds = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature.astype(np.int32)))
                columns = [batch.column(i).slice(first, end - first) for i in (2, 3)]
                yield pa.RecordBatch.from_arrays([*columns, found], names=["toxic", "fold", "features"])

    rows = written(texts.mapInArrow(run, "toxic int, fold int, features array<int>"), "toxicity-rows")
    used = np.zeros((folds, 2))
    for r in rows.groupBy("fold", "toxic").agg(F.count("*").alias("n")).collect():
        used[r.fold, r.toxic] = r.n
    if not used.sum(axis=0).all():
        return ToxicityModel(np.zeros(FEATURES), 500.0 if used[:, 1].any() else -500.0)
    features, texts_with = texts_with_features(rows, folds, least)
    share = np.array([sizes[v] / used[:, v].sum() for v in (0, 1)])

    def learn(left_out: int | None = None) -> ToxicityModel:
        """The classifier without the texts of one fold."""
        some = np.arange(folds) != left_out
        (others, bad), (others_with, toxic_with) = used[some].sum(axis=0), texts_with[some].sum(axis=0)
        all_with = others_with + toxic_with
        ratio = np.log((toxic_with + 1) / (bad + 2)) - np.log((others_with + 1) / (others + 2))
        clear = np.where(all_with >= least, np.abs(ratio) * np.sqrt(all_with), -1)
        chosen = np.sort(np.argsort(-clear, kind="stable")[: min(kept, int((clear >= 0).sum()))])
        best, worth = features[chosen], ratio[chosen]
        if not len(best):
            return ToxicityModel(np.zeros(FEATURES), float(np.log(sizes[1] / sizes[0])))
        place = np.full(FEATURES, -1, dtype=np.int32)
        place[best] = np.arange(len(best))

        def vector(found: list[int]) -> SparseVector:
            at = place[found]
            at = np.sort(at[at >= 0])
            return SparseVector(len(worth), at, worth[at])

        weight = F.when(F.col("toxic") == 1, float(share[1])).otherwise(float(share[0]))
        learnt = rows if left_out is None else rows.filter(F.col("fold") != left_out)
        ready = learnt.select(
            F.udf(vector, VectorUDT())("features").alias("features"), F.col("toxic").cast("double").alias("label"), weight.alias("weight")
        ).coalesce(4).persist()  # few rows; with more parts, each step of the fit would shuffle its gradients
        fitted = LogisticRegression(weightCol="weight", regParam=penalty, maxIter=60, standardization=False).fit(ready)
        ready.unpersist()
        weights = np.zeros(FEATURES)
        weights[best] = fitted.coefficients.toArray() * worth
        return ToxicityModel(weights, float(fitted.intercept))

    def margins(left_out: int) -> pa.Table:
        """What the texts of a fold score in a model that has not seen them."""
        model = learn(left_out)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = batch.column(1)
                row = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
                total = np.bincount(row, model.weights[found.flatten().to_numpy()], len(batch)) + model.intercept
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total)], names=["toxic", "margin"])

        return rows.filter(F.col("fold") == left_out).select("toxic", "features").mapInArrow(add, "toxic int, margin double").toArrow()

    model = learn()
    if ((used.sum(axis=0) - used) > 0).all():  # every fit has both classes
        seen = pa.concat_tables([margins(f) for f in range(folds)])
        label_of = seen["toxic"].to_numpy()
        cut = best_cut(seen["margin"].to_numpy(), label_of, share[label_of])
        model.intercept += float(np.log(decision / (1 - decision))) - cut
    return model


def held_out(key: str = "doc_id"):
    """A third of all documents, by a checksum of their key, whose labels no fit sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model fitted on labelled documents that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = fit_toxicity(docs, labels.filter(~held_out())).score(docs.select("doc_id", "text"), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
