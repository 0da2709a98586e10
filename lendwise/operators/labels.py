"""Readable labels for coded category values.

The code dictionaries are a small dimension table (one row per dictionary and
code, a few dozen rows in all) that does not grow with the data, so it is
broadcast to the row-level side of every lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dictionary(code_labels: DataFrame) -> DataFrame:
    """One row per (dictionary, code)."""
    return code_labels.select("dictionary", "code", "label").dropDuplicates(["dictionary", "code"])


def as_text(c: Column) -> Column:
    return c.cast("string")


def unpivot_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): ``column`` and its ``value`` as text (NULL kept)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), as_text(F.col(c)).alias("value")) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("_kv")).select(*keep, "_kv.column", "_kv.value")


def attach_labels(long: DataFrame, code_labels: DataFrame, column_col: str = "column", value_col: str = "value") -> DataFrame:
    """Add ``label``: the dictionary label of ``value`` in the dictionary named by ``column``."""
    d = dictionary(code_labels).withColumnRenamed("label", "_label")
    joined = long.join(
        F.broadcast(d),
        (F.col(column_col) == F.col("dictionary")) & (F.col(value_col) == F.col("code")),
        "left",
    )
    return joined.drop("dictionary", "code").withColumnRenamed("_label", "label")


def code_display(value: Column, label: Column) -> Column:
    """'code: label' when a label exists, else the code itself (NULL stays NULL)."""
    return F.when(label.isNotNull(), F.concat(value, F.lit(": "), label)).otherwise(value)


def decode_long(df: DataFrame, code_labels: DataFrame, cols: Sequence[str], key: str = "application_id") -> DataFrame:
    """One row per (input row, coded column) with value, label and display text."""
    present = [c for c in cols if c in df.columns]
    long = unpivot_text(df, present, keep=[key])
    labelled = attach_labels(long, code_labels)
    return labelled.select(
        F.col(key),
        F.col("column"),
        F.col("value"),
        F.col("label"),
        code_display(F.col("value"), F.col("label")).alias("display"),
    )
