"""Versions of the data stages, so that every later step can name the data it used."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.operators.features import swap_columns
from lendwise.operators.fingerprint import table_fingerprint
from lendwise.plans import common
from lendwise.session import scratch_path
from lendwise.sources.records import Records

VERSION = "stage string, version int, rows bigint, columns int, fingerprint string, path string"


class VersionStore:
    """Numbered versions of named tables in a shared folder.

    A version is written whole and never changed.  It counts once its record is
    there, so a table left by a run that was stopped is not taken for one.  One
    run at a time may add versions of a stage; any number may read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.records = Records(spark, f"{self.root}/versions", VERSION)

    def current(self) -> DataFrame:
        """The latest version of every stage."""
        latest = Window.partitionBy("stage").orderBy(F.desc("version"))
        return self.records.read().withColumn("_n", F.row_number().over(latest)).filter("_n = 1").drop("_n")

    def put(self, stage: str, table: DataFrame) -> int:
        """Keep ``table`` as the next version unless it equals the latest one; returns the current version."""
        rows, fingerprint = table_fingerprint(table)
        latest = self.current().filter(F.col("stage") == stage).first()
        if latest and latest["fingerprint"] == fingerprint:
            return latest["version"]
        version = latest["version"] + 1 if latest else 1
        path = f"{self.root}/tables/{stage}-{version}-{uuid.uuid4().hex[:8]}"
        table.write.parquet(path)
        self.records.add(stage, version, rows, len(table.columns), fingerprint, path)
        return version

    def read(self, stage: str, version: int | None = None) -> DataFrame:
        """A stage as it was stored, by default in its latest version."""
        versions = self.current() if version is None else self.records.read().filter(F.col("version") == version)
        found = versions.filter(F.col("stage") == stage).first()
        if found is None:
            raise KeyError(f"no version {version or ''} of stage {stage!r}")
        return self.spark.read.parquet(found["path"])


def data_stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every stage of the data, from the raw filing to validation rows with two measures exchanged."""
    validation = common.holdout_rows(spark, data_dir).drop("split")
    return {
        "raw": common.raw_applications(spark, data_dir),
        "cleaned": common.model_clean_table(spark, data_dir),
        "training": common.train_rows(spark, data_dir).drop("split"),
        "validation": validation,
        "changed": swap_columns(validation, "loan_amount", "property_value"),
    }


def version_data_stages(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Store each stage that is new or has changed as its next version; returns the current version of each."""
    versions = VersionStore(spark, store)
    stages = data_stages(spark, data_dir)
    for stage, table in stages.items():
        versions.put(stage, table)
    return versions.current().filter(F.col("stage").isin(list(stages))).drop("path")


def version_data_stages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of all data stages in a new store."""
    return version_data_stages(spark, data_dir, scratch_path(spark, "versions"))
