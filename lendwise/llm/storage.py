"""Intermediate tables of multi-step text operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendwise.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor recomputes nothing before this point,
    and every later reader sees the same rows.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
