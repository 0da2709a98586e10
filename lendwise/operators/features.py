"""Derived model features and the deliberate column swap used to test drift monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import columns as C
from lendwise.functions.numeric import clip


def log_features(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Add ln(1 + x) of each source column under its new name; originals stay."""
    mapping = mapping or C.LOG_FEATURES
    return df.withColumns({new: F.log1p(F.col(src)) for src, new in mapping.items()})


def clipped_ratio(num: Column, den: Column, scale: float = 100.0, lo: float = 0.0, hi: float = 200.0) -> Column:
    """num / den * scale clipped to [lo, hi].

    A zero denominator gives ``hi`` for a positive numerator, ``lo`` for a
    negative one and NULL for a zero numerator; NULL in either gives NULL.
    """
    ratio = clip(num / den * F.lit(scale), lo, hi)
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(hi)).when(num < 0, F.lit(lo)))
        .otherwise(ratio)
    )


def add_feature_columns(df: DataFrame) -> DataFrame:
    """Log features and the clipped loan-to-value ratio, minus the feature-stage drops."""
    out = log_features(df).withColumn(
        C.RATIO_FEATURE, clipped_ratio(F.col("loan_amount"), F.col("property_value"))
    )
    return out.drop(*C.FEATURE_STAGE_DROPS)


# Preferred column pairs for the drift demonstration, in order.
SWAP_PREFERENCES = [
    ("loan_amount_log", "income"),
    ("loan_amount", "property_value"),
    ("income", "loan_to_value_ratio"),
    ("loan_amount", "income"),
]


def select_swap_features(df: DataFrame, exclude: Sequence[str] = (C.TARGET, "application_id", "batch_id")) -> tuple[str, str]:
    """The first preferred pair present, else the first two numeric columns."""
    cols = set(df.columns)
    for a, b in SWAP_PREFERENCES:
        if a in cols and b in cols:
            return a, b
    numeric = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]
    if len(numeric) < 2:
        raise ValueError("no pair of numeric columns to swap")
    return numeric[0], numeric[1]


def swap_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Exchange the values of two columns row by row; derived columns are not recomputed."""
    return df.withColumns({a: F.col(b).cast(df.schema[a].dataType), b: F.col(a).cast(df.schema[b].dataType)})
