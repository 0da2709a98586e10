"""Repeatable samples and splits keyed by application id.

Every draw is a function of (seed, purpose, key) only, so it does not depend
on partitioning, task retries or the order rows arrive in, and rows sharing
a key always land on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.functions.numeric import uniform_hash

DEFAULT_HOLDOUT = 10_000


def draw(df: DataFrame, seed: int, purpose: str, key: str = C.KEY) -> DataFrame:
    return df.withColumn("_u", uniform_hash(F.col(key), seed, purpose))


def sample_ids_exact(df: DataFrame, n: int, seed: int = 42, purpose: str = "holdout", key: str = C.KEY, strict: bool = True) -> DataFrame:
    """Exactly ``n`` distinct keys drawn uniformly without replacement.

    The keys with the n smallest hash draws are taken.  To keep that top-n off
    a single task at scale, rows are first cut at a draw threshold that keeps
    slightly more than n keys (sized from an approximate distinct count), and
    only those candidates are ranked.  If the cut keeps too few keys it is
    widened, so the result is always exact.  Fewer than n distinct keys is an
    error when ``strict``; otherwise all keys are returned.
    """
    if n <= 0:
        return df.sparkSession.createDataFrame([], f"{key} bigint")
    keyed = draw(df.select(key), seed, purpose, key)
    est = keyed.agg(F.approx_count_distinct(key, 0.02).alias("d")).first()["d"] or 0
    frac = 1.0 if est <= n else min(1.0, (n * 1.1 + 100.0) / est)
    while True:
        cand = keyed.filter(F.col("_u") < F.lit(frac)).dropDuplicates([key])
        found = cand.count()
        if found >= n or frac >= 1.0:
            break
        frac = min(1.0, frac * 2.0)
    if found < n:
        if strict:
            raise ValueError(f"cannot draw {n} distinct {key} values from {found}")
        return cand.select(key)
    return cand.orderBy("_u", key).limit(n).select(key)


def mark_sample(df: DataFrame, ids: DataFrame, column: str, inside: str, outside: str, key: str = C.KEY) -> DataFrame:
    """Tag each row by whether its key is among ``ids``."""
    hit = ids.select(F.col(key), F.lit(True).alias("_hit"))
    return (
        df.join(hit, key, "left")
        .withColumn(column, F.when(F.col("_hit"), F.lit(inside)).otherwise(F.lit(outside)))
        .drop("_hit")
    )


def holdout_split(df: DataFrame, n: int | None = None, seed: int = 42, key: str = C.KEY) -> DataFrame:
    """Add ``split``: 'holdout' for every row of exactly n drawn keys, else 'train'.

    Without n, 10,000 keys are drawn, but at most a fifth of all distinct keys.
    """
    if n is None:
        n = min(DEFAULT_HOLDOUT, df.select(key).distinct().count() // 5)
    ids = sample_ids_exact(df, n, seed, "holdout", key)
    return mark_sample(df, ids, "split", "holdout", "train", key)


def sample_cap(df: DataFrame, n: int | None = 300_000, seed: int = 42, key: str = C.KEY) -> DataFrame:
    """All rows when there are at most n, else exactly n rows drawn uniformly.

    Rows are ranked by (draw of their key, key, remaining columns), after a
    cut at a draw threshold so that only about n candidates are ranked; the
    top n is the sample itself, so its size is the parameter's.
    """
    if n is None:
        return df
    total = df.count()
    if total <= n:
        return df
    keyed = draw(df, seed, "cap", key)
    frac = min(1.0, (n * 1.1 + 100.0) / total)
    while True:
        cand = keyed.filter(F.col("_u") < F.lit(frac))
        if cand.count() >= n or frac >= 1.0:
            break
        frac = min(1.0, frac * 2.0)
    # Equal keys are copies; a stable tie-break over all columns keeps the
    # choice independent of partitioning.
    order = ["_u", key] + [c for c in df.columns if c != key]
    return cand.orderBy(*order).limit(n).drop("_u")


def split_ratio(df: DataFrame, ratio: float = 0.8, seed: int = 42, key: str = C.KEY, column: str = "part") -> DataFrame:
    """'train' with probability ``ratio`` per key, else 'test'; no shuffle."""
    u = uniform_hash(F.col(key), seed, "split")
    return df.withColumn(column, F.when(u < F.lit(ratio), F.lit("train")).otherwise(F.lit("test")))


def fold_of(key_col, k: int = 5, seed: int = 42):
    """Fold number 0..k-1 per key, repeatable and independent of partitioning."""
    return F.floor(uniform_hash(key_col, seed, "fold") * F.lit(k)).cast("int")


def preview_rows(df: DataFrame, n: int = 5, key: str = C.KEY) -> DataFrame:
    """The n rows with the lowest key, transposed to one row per (column, position)."""
    top = df.orderBy(key).limit(n)
    from pyspark.sql import Window

    # n rows at most: a single-partition window over them is intended.
    ranked = top.withColumn("position", F.row_number().over(Window.partitionBy().orderBy(key)).cast("int"))
    as_text = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        as_text.append(F.struct(F.lit(f.name).alias("column"), c.cast("string").alias("value")))
    return ranked.select("position", F.explode(F.array(*as_text)).alias("kv")).select(
        F.col("kv.column").alias("column"), F.col("position"), F.col("kv.value").alias("value")
    )
