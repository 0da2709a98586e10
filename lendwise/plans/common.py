"""Shared building blocks of the jobs: reading the source tables and keeping
the cleaned stages as written Parquet tables.

Each stage of the workflow (cleaned, model-ready, features) is written once
per run to the shared checkpoint folder and read back.  Later steps then scan
typed Parquet, so their filters and projections reach the file scan, the
lineage stays short, and a lost executor only recomputes from the last
written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.operators import cleaning, features, sampling
from lendwise.session import materialize
from lendwise.sources.tables import read_table, table_path

SEED = 42

_STAGES: dict[tuple, DataFrame] = {}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    Large inputs already arrive in many splits and are left alone; a small
    file with a single row group would otherwise run every row-wise step on
    one core.
    """
    spark = df.sparkSession
    want = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def input_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number and hashes of the files of the filed records, from their paths, sizes and times.

    It changes when a file is added, replaced or removed.  Only the folder is
    listed; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, "loan_applications"))
    hashed = lambda seed: F.sum(F.xxhash64(F.lit(seed), "path", "length", "modificationTime").cast("decimal(38,0)"))
    return tuple(files.agg(F.count("*"), hashed(1), hashed(2)).first())


def _memo(spark: SparkSession, key: tuple, build) -> DataFrame:
    """One written copy of a stage per application, session and state of the input files."""
    full = (spark.sparkContext.applicationId, id(spark), input_state(spark, key[1])) + key
    hit = _STAGES.get(full)
    if hit is None or hit.sparkSession is not spark:
        hit = _STAGES[full] = build()
    return hit


def raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filed application records: every field text except the id and arrival time."""
    raw = read_table(spark, data_dir, "loan_applications")
    return raw.select(
        *[F.col(n) if n in (C.KEY, C.ARRIVAL) else F.col(n).cast("string").alias(n) for n in raw.columns]
    )


def eda_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, labelled table of decided applications (written once for each state of the input)."""
    return _memo(
        spark,
        ("eda", data_dir),
        lambda: materialize(cleaning.prepare_eda(spread(raw_applications(spark, data_dir))), "eda"),
    )


def model_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows eligible for modelling (written once for each state of the input)."""
    return _memo(
        spark,
        ("model_clean", data_dir),
        lambda: materialize(cleaning.prepare_model_clean(eda_table(spark, data_dir)), "model_clean"),
    )


FEATURE_COLUMNS_ORDER = (
    [C.KEY, "split", C.TARGET, C.CO_FLAG]
    + [c for c in C.CATEGORIES if c not in C.FEATURE_STAGE_DROPS]
    + C.MEASURES
    + list(C.LOG_FEATURES.values())
    + [C.RATIO_FEATURE, C.ARRIVAL]
)


def features_table(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Model features with a ``split`` column: exactly n holdout ids (by default as in ``holdout_split``), the rest train."""

    def build() -> DataFrame:
        clean = model_clean_table(spark, data_dir)
        feats = features.add_feature_columns(clean)
        split = sampling.holdout_split(feats, n, seed)
        return materialize(split.select(*FEATURE_COLUMNS_ORDER), "features")

    return _memo(spark, ("features", data_dir, n, seed), build)


def train_rows(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    return features_table(spark, data_dir, n, seed).filter(F.col("split") == "train")


def holdout_rows(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    return features_table(spark, data_dir, n, seed).filter(F.col("split") == "holdout")


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_labels")
