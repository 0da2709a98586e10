"""Fingerprints of tables, versions of the data stages, and stages that follow their input files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from lendwise.plans import common
from lendwise.plans.versions import VersionStore
from lendwise.session import scratch_path

SCHEMA = "id long, a string, b string, x double"
ROWS = [(1, "", None, 1.5), (2, None, "", 0.0), (3, "x", "y", None), (3, "x", "y", None)]


def test_versions_are_kept(spark):
    root = scratch_path(spark, "versions")
    store, first = VersionStore(spark, root), spark.createDataFrame(ROWS, SCHEMA)
    assert store.put("one", first) == 1
    assert store.put("one", first.repartition(4)) == 1
    assert store.put("one", first.fillna("")) == 2
    assert store.put("two", first) == 1
    assert VersionStore(spark, root).put("one", first) == 3  # equal to version 1, but not to the latest
    assert sorted(store.read("one", 1).collect(), key=str) == sorted(first.collect(), key=str)
    assert store.read("one", 2).filter("a IS NULL").count() == 0
    assert {(r["stage"], r["version"]) for r in store.current().collect()} == {("one", 3), ("two", 1)}
    with pytest.raises(KeyError):
        store.read("one", 9)


def test_stages_follow_replaced_files(spark, sf001, tmp_path):
    """A file older than the newest is replaced by one with as many rows and an old time."""
    filed = spark.read.parquet(f"{sf001}/loan_applications.parquet").filter("action_taken = '1'").limit(40)
    folder = tmp_path / "loan_applications.parquet"
    folder.mkdir()

    def put(name: str, df, time: int) -> None:
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}-{time}"))
        part = next((tmp_path / f"{name}-{time}").glob("part-*"))
        shutil.copy(part, folder / f"{name}.parquet")
        os.utime(folder / f"{name}.parquet", (time, time))

    put("old", filed.withColumn("state_code", F.lit("AA")), 1_700_000_000)
    put("new", filed.withColumn("state_code", F.lit("BB")), 1_700_009_000)
    states = lambda: {r[0] for r in common.eda_table(spark, str(tmp_path)).select("state_code").distinct().collect()}
    assert states() == {"AA", "BB"}
    put("old", filed.withColumn("state_code", F.lit("CC")), 1_700_005_000)
    assert states() == {"BB", "CC"}
