"""Monitoring reports persisted as JSON lines, one object per metric row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def sink_report_json(report: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the report rows as JSON lines (nulls kept)."""
    report.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_report_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
