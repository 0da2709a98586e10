"""Data quality and drift monitoring of uploaded batches.

Drift compares a reference side with a current side.  Both arrive as one
long frame tagged with ``side`` ('ref' / 'cur'), so one grouped aggregate
serves every monitored column (and, optionally, every state or batch).
Numerical columns use the earth mover's distance normalised by the
reference spread; categorical columns use the Jensen-Shannon distance.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import columns as C
from lendwise.operators.cumulative import exact_percentiles, last_known, null_safe_join, running_totals

STD_FLOOR = 0.001


# ------------------------------------------------------------------ batches


def earliest_batch(batches: DataFrame) -> int:
    """The reference batch: earliest upload time, ties to the lowest id."""
    row = batches.agg(F.min(F.struct("uploaded_at", "batch_id")).alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("no uploaded batches")
    return int(row["b"]["batch_id"])


def latest_batch(batches: DataFrame) -> int:
    """The most recent upload: latest time, ties to the highest id."""
    row = batches.agg(F.max(F.struct("uploaded_at", "batch_id")).alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("no uploaded batches")
    return int(row["b"]["batch_id"])


def data_columns(df: DataFrame, ids: Sequence[str] = C.BATCH_ID_COLUMNS) -> list[str]:
    return [c for c in df.columns if c not in set(ids)]


def column_roles(df: DataFrame, ids: Sequence[str] = C.BATCH_ID_COLUMNS,
                 int_categorical: Sequence[str] = C.INT_CATEGORICAL) -> tuple[list[str], list[str]]:
    """(numerical, categorical) data columns: doubles are numerical; strings and
    the declared integer codes are categorical."""
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in set(ids):
            continue
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            num.append(f.name)
        elif isinstance(f.dataType, T.StringType) or f.name in set(int_categorical):
            cat.append(f.name)
    return num, cat


def monitored_columns(ref: DataFrame, cur: DataFrame, numeric: Sequence[str] = C.MONITORED_NUMERIC,
                      categorical: Sequence[str] = C.MONITORED_CATEGORICAL) -> tuple[list[str], list[str]]:
    """The listed columns present on both sides, in list order; an error if there are none."""
    both = set(ref.columns) & set(cur.columns)
    num = [c for c in numeric if c in both]
    cat = [c for c in categorical if c in both]
    if not num and not cat:
        raise ValueError("no monitored column is present on both sides")
    return num, cat


def column_kinds(df: DataFrame, ids: Sequence[str] = C.BATCH_ID_COLUMNS,
                 int_categorical: Sequence[str] = C.INT_CATEGORICAL) -> DataFrame:
    num, cat = column_roles(df, ids, int_categorical)
    cols = data_columns(df, ids)
    counts = df.agg(F.count(F.lit(1)).alias("rows"))
    metrics = [
        ("row_count", F.col("rows")),
        ("column_count", F.lit(len(cols))),
        ("numerical", F.lit(len(num))),
        ("categorical", F.lit(len(cat))),
        ("datetime", F.lit(0)),
        ("text", F.lit(0)),
    ]
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("bigint").alias("value")) for m, v in metrics])).alias("m")
    ).select("m.metric", "m.value")


# -------------------------------------------------------------------- drift


def tag_sides(ref: DataFrame, cur: DataFrame) -> DataFrame:
    return ref.withColumn("side", F.lit("ref")).unionByName(cur.withColumn("side", F.lit("cur")), allowMissingColumns=True)


def long_numeric(tagged: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])
    return tagged.select(*keep, "side", F.explode(pairs).alias("_kv")).select(*keep, "side", "_kv.column", "_kv.v").filter(
        F.col("v").isNotNull()
    )


def long_text(tagged: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    return tagged.select(*keep, "side", F.explode(pairs).alias("_kv")).select(*keep, "side", "_kv.column", "_kv.value").filter(
        F.col("value").isNotNull()
    )


def wasserstein_counts(counts: DataFrame, group: Sequence[str], spread: DataFrame) -> DataFrame:
    """Normalised earth mover's distance from per-value counts.

    ``counts`` holds group columns, a distinct value ``v`` and its counts
    ``c_ref`` and ``c_cur``; ``spread`` holds the group columns and ``std_ref``.
    """
    g = list(group)
    rows = running_totals(counts, g, "v", ["c_ref", "c_cur"])
    f_ref = F.try_divide(F.col("cum_c_ref").cast("double"), F.col("tot_c_ref").cast("double"))
    f_cur = F.try_divide(F.col("cum_c_cur").cast("double"), F.col("tot_c_cur").cast("double"))
    gap = F.abs(f_ref - f_cur) * (F.col("next_value") - F.col("v"))
    area = rows.groupBy(*g).agg(F.max("tot_c_ref").alias("n_ref"), F.max("tot_c_cur").alias("n_cur"), F.sum(gap).alias("area"))
    out = null_safe_join(area, spread, g, "left")
    score = F.when(
        (F.col("n_ref") > 0) & (F.col("n_cur") > 0),
        F.coalesce(F.col("area"), F.lit(0.0)) / F.greatest(F.col("std_ref"), F.lit(STD_FLOOR)),
    )
    return out.select(*g, F.col("n_ref").cast("bigint").alias("n_ref"), F.col("n_cur").cast("bigint").alias("n_cur"), score.alias("score"))


def wasserstein(long: DataFrame, group: Sequence[str] = ("column",)) -> DataFrame:
    """Area between the two empirical CDFs over the reference population std (floored).

    ``long`` holds group columns, ``side`` and a non-null value ``v``.
    Returns group, n_ref, n_cur and score (NULL when a side has no values).
    """
    g = list(group)
    counts = long.groupBy(*g, "v").agg(
        F.count_if(F.col("side") == "ref").cast("long").alias("c_ref"),
        F.count_if(F.col("side") == "cur").cast("long").alias("c_cur"),
    )
    spread = long.filter(F.col("side") == "ref").groupBy(*g).agg(F.stddev_pop("v").alias("std_ref"))
    return wasserstein_counts(counts, g, spread)


def value_curves(ref_long: DataFrame, ref_key: Sequence[str] = ()) -> DataFrame:
    """All that distances to a reference need of its numbers: at each distinct value of a column,
    the share of values up to it and their sum over all values, with the column's count and spread."""
    rk = [*ref_key, "column"]
    ref = ref_long.groupBy(*rk, "v").agg(F.count(F.lit(1)).alias("n")).withColumn("s", F.col("v") * F.col("n"))
    ref = running_totals(ref, rk, "v", ["n", "s"]).select(
        *rk, "v", (F.col("cum_n") / F.col("tot_n")).alias("share"), (F.col("cum_s") / F.col("tot_n")).alias("mean")
    )
    spread = ref_long.groupBy(*rk).agg(F.count(F.lit(1)).alias("n_ref"), F.stddev_pop("v").alias("std_ref"))
    return null_safe_join(ref, spread, rk)


def wasserstein_vs_reference(ref_long: DataFrame, cur_long: DataFrame, key: str | Sequence[str] = "batch_id",
                             ref_key: Sequence[str] = ()) -> DataFrame:
    """Distance of every current upload (``key``) to one reference, per column."""
    return wasserstein_to_curves(value_curves(ref_long, ref_key), cur_long, key, ref_key)


def wasserstein_to_curves(curves: DataFrame, cur_long: DataFrame, key: str | Sequence[str] = "batch_id",
                          ref_key: Sequence[str] = ()) -> DataFrame:
    """Distance of every current upload (``key``) to the reference behind the given value curves, per column.

    With F the reference's cumulative shares and A(x) the area under F up to x,
    the distance between two neighbouring values of an upload, whose own share c
    stays the same there, follows from A at both values and at the one point
    where F passes c.  These are looked up for the upload's values, so the work
    grows with the uploads' rows and the reference is never repeated for them.
    Areas cancel up to rounding errors, so the score has twelve decimal places.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rk, uk = [*ref_key, "column"], [*keys, "column"]
    ref = curves.select(*rk, "v", F.lit(0).alias("side"), "share", "mean")
    cur = cur_long.groupBy(*uk, "v").agg(F.count(F.lit(1)).alias("n"))
    cur = running_totals(cur, uk, "v", ["n"]).select(
        *uk, "v", "prev_value", "next_value", F.lit(1).alias("side"), F.col("tot_n").alias("n_cur"), (F.col("cum_n") / F.col("tot_n")).alias("level")
    )
    own = [k for k in keys if k not in rk]  # they only spread equal values over ranges

    at_value = ref.select(*rk, "v", "side", F.struct("share", "mean").alias("known")).unionByName(cur, allowMissingColumns=True)
    known = last_known(at_value, rk, ["v", "side", *own], "known").filter("side = 1")
    points = known.withColumn("area", F.coalesce(F.col("v") * F.col("known.share") - F.col("known.mean"), F.lit(0.0))).drop("known")

    crossing = F.struct(F.col("v").alias("x"), (F.col("v") * F.col("share") - F.col("mean")).alias("area"))
    at_level = ref.select(*rk, "side", (-F.col("share")).alias("down"), crossing.alias("cross")).unionByName(
        points.withColumn("down", -F.col("level")), allowMissingColumns=True
    )
    placed = last_known(at_level, rk, ["down", "side", *own, "v"], "cross").filter("side = 1")

    following = placed.select(*uk, F.col("v").alias("next_value"), F.col("area").alias("next_area"))
    a, b, c, x = F.col("v"), F.col("next_value"), F.col("level"), F.col("cross.x")
    area_a, area_b, area_x = F.col("area"), F.col("next_area"), F.col("cross.area")
    between = (
        F.when(b.isNull(), F.when(x > a, x - a - (area_x - area_a)).otherwise(F.lit(0.0)))  # beyond the upload's last value
        .when(x <= a, area_b - area_a - c * (b - a))
        .when(x >= b, c * (b - a) - (area_b - area_a))
        .otherwise(c * (x - a) - (area_x - area_a) + (area_b - area_x) - c * (b - x))
    )
    before = F.when(F.col("prev_value").isNull(), area_a).otherwise(F.lit(0.0))
    areas = placed.join(following, [*uk, "next_value"], "left").groupBy(*uk).agg(
        F.max("n_cur").alias("n_cur"), F.sum(between + before).alias("distance")
    )
    spread = curves.groupBy(*rk).agg(F.first("n_ref").alias("n_ref"), F.first("std_ref").alias("std_ref"))
    score = F.when(F.col("n_ref") > 0, F.round(F.col("distance") / F.greatest(F.col("std_ref"), F.lit(STD_FLOOR)), 12))
    return areas.join(spread, rk, "left").select(*uk, F.coalesce("n_ref", F.lit(0)).cast("bigint").alias("n_ref"), F.col("n_cur").cast("bigint"), score.alias("score"))


def category_shares(ref_long: DataFrame) -> DataFrame:
    """All that distances to a reference need of its categories: count and share of each value of a column."""
    counts = ref_long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c_ref"))
    return counts.select("column", "value", "c_ref", (F.col("c_ref") / F.sum("c_ref").over(Window.partitionBy("column"))).alias("P"))


def jensen_shannon_vs_reference(ref_long: DataFrame, cur_long: DataFrame, key: str = "batch_id") -> DataFrame:
    """Jensen-Shannon distance of every current upload to one reference, per column."""
    return jensen_shannon_to_shares(category_shares(ref_long), cur_long, key)


def jensen_shannon_to_shares(shares: DataFrame, cur_long: DataFrame, key: str = "batch_id") -> DataFrame:
    """Jensen-Shannon distance of every current upload to the reference with the given category shares, per column.

    Categories seen only on the reference side contribute P ln 2 each, so
    their total is ln 2 times the reference share missing from the upload and
    the reference categories never need pairing with each upload.
    """
    ref_share = shares.select("column", "value", "P")
    ref_n = shares.groupBy("column").agg(F.sum("c_ref").alias("n_ref"))
    cur_counts = cur_long.groupBy(key, "column", "value").agg(F.count(F.lit(1)).alias("c_cur"))
    cur = cur_counts.withColumn("Q", F.col("c_cur") / F.sum("c_cur").over(Window.partitionBy(key, "column")))
    j = cur.join(ref_share, ["column", "value"], "left").withColumn("P", F.coalesce(F.col("P"), F.lit(0.0)))
    M = (F.col("P") + F.col("Q")) / F.lit(2.0)
    per = j.groupBy(key, "column").agg(
        F.sum(F.when(F.col("P") > 0, F.col("P") * F.log(F.col("P") / M)).otherwise(F.lit(0.0))).alias("kp_in"),
        F.sum("P").alias("p_in"),
        F.sum(F.col("Q") * F.log(F.col("Q") / M)).alias("kl_q"),
        F.sum("c_cur").alias("n_cur"),
    ).join(ref_n, "column", "left")
    kl_p = F.col("kp_in") + F.lit(math.log(2.0)) * F.greatest(F.lit(1.0) - F.col("p_in"), F.lit(0.0))
    score = F.when(
        (F.coalesce(F.col("n_ref"), F.lit(0)) > 0) & (F.col("n_cur") > 0),
        F.sqrt(F.greatest(F.lit(0.5) * kl_p + F.lit(0.5) * F.col("kl_q"), F.lit(0.0))),
    )
    return per.select(key, "column", F.coalesce(F.col("n_ref"), F.lit(0)).cast("bigint").alias("n_ref"),
                      F.col("n_cur").cast("bigint").alias("n_cur"), score.alias("score"))


def jensen_shannon(long: DataFrame, group: Sequence[str] = ("column",)) -> DataFrame:
    """Jensen-Shannon distance (natural log) over the union of non-null categories."""
    g = list(group)
    counts = long.groupBy(*g, "value").agg(
        F.count_if(F.col("side") == "ref").alias("c_ref"), F.count_if(F.col("side") == "cur").alias("c_cur")
    )
    totals = counts.groupBy(*g).agg(F.sum("c_ref").alias("n_ref"), F.sum("c_cur").alias("n_cur"))
    j = null_safe_join(counts, totals, g)
    P = F.try_divide(F.col("c_ref").cast("double"), F.col("n_ref").cast("double"))
    Q = F.try_divide(F.col("c_cur").cast("double"), F.col("n_cur").cast("double"))
    M = (P + Q) / F.lit(2.0)
    kl = j.groupBy(*g).agg(
        F.first("n_ref").alias("n_ref"),
        F.first("n_cur").alias("n_cur"),
        F.sum(F.when(F.col("c_ref") > 0, P * F.log(P / M)).otherwise(F.lit(0.0))).alias("kl_p"),
        F.sum(F.when(F.col("c_cur") > 0, Q * F.log(Q / M)).otherwise(F.lit(0.0))).alias("kl_q"),
    )
    score = F.when(
        (F.col("n_ref") > 0) & (F.col("n_cur") > 0),
        F.sqrt(F.greatest(F.lit(0.5) * F.col("kl_p") + F.lit(0.5) * F.col("kl_q"), F.lit(0.0))),
    )
    return kl.select(*g, F.col("n_ref").cast("bigint").alias("n_ref"), F.col("n_cur").cast("bigint").alias("n_cur"), score.alias("score"))


def column_frame(spark, cols: Sequence[str], kind: str | None = None) -> DataFrame:
    rows = [(i, c) for i, c in enumerate(cols)]
    df = spark.createDataFrame(rows, "pos int, column string")
    return df.withColumn("kind", F.lit(kind)) if kind else df


def drift_scores(ref: DataFrame, cur: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 threshold: float = C.DRIFT_THRESHOLD) -> DataFrame:
    """One row per column: kind, n_ref, n_cur, score, drifted (score >= threshold)."""
    spark = ref.sparkSession
    tagged = tag_sides(ref.select(*numeric, *categorical), cur.select(*numeric, *categorical))
    parts = []
    if numeric:
        w = wasserstein(long_numeric(tagged, numeric))
        parts.append(column_frame(spark, numeric, "numerical").join(w, "column", "left"))
    if categorical:
        js = jensen_shannon(long_text(tagged, categorical))
        parts.append(
            column_frame(spark, categorical, "categorical").withColumn("pos", F.col("pos") + F.lit(len(numeric))).join(js, "column", "left")
        )
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select(
        "pos", "column", "kind",
        F.coalesce(F.col("n_ref"), F.lit(0)).cast("bigint").alias("n_ref"),
        F.coalesce(F.col("n_cur"), F.lit(0)).cast("bigint").alias("n_cur"),
        "score",
        F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False)).alias("drifted"),
    )


def dataset_drift(scores: DataFrame, share: float = C.DATASET_DRIFT_SHARE) -> DataFrame:
    return scores.agg(
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count_if(F.col("drifted")).cast("int").alias("drifted"),
    ).withColumn("drift_share", F.col("drifted") / F.col("columns")).withColumn(
        "dataset_drift", F.col("drift_share") >= F.lit(share)
    )


# ------------------------------------------------------------ data summary


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.column", "_kv.v")
    m = long.groupBy("column").agg(
        F.count("v").cast("bigint").alias("count"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
    )
    q = exact_percentiles(long, ["column"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n")
    names = column_frame(df.sparkSession, cols)
    return names.join(m, "column", "left").join(q, "column", "left").orderBy("pos").select(
        "column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "min", "max", "mean", "std", "p25", "p50", "p75"
    )


def unique_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.column", "_kv.value")
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    counts = long.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    return null_safe_join(counts, rows, []).select(
        "column", "value", F.col("count").cast("bigint").alias("count"), (F.col("count") / F.col("_rows")).alias("share")
    )


def missing_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    total = sum((F.col(f"m{i}") for i in range(len(cols))), F.lit(0))
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("bigint").alias("missing"),
                        F.try_divide(F.col(f"m{i}").cast("double"), F.col("_rows").cast("double")).alias("share"))
               for i, c in enumerate(cols)]
    structs.append(F.struct(F.lit("__all__").alias("column"), total.cast("bigint").alias("missing"),
                            F.try_divide(total.cast("double"), (F.col("_rows") * F.lit(len(cols))).cast("double")).alias("share")))
    return agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def empty_rows_and_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    agg = df.agg(F.count_if(all_null).alias("empty_rows"), *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    empty_cols = sum((F.when(F.col(f"n{i}") == 0, 1).otherwise(0) for i in range(len(cols))), F.lit(0))
    return agg.select(F.col("empty_rows").cast("bigint").alias("empty_rows"), empty_cols.cast("int").alias("empty_columns"))


def duplicated_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows beyond the first copy of each data-column combination (NULL equals NULL).

    Grouping combines map-side, so even a hot group of copies costs one
    partial row per task.
    """
    per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.sum("n").cast("bigint").alias("rows"), F.sum(F.col("n") - 1).cast("bigint").alias("duplicated_rows")).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("duplicated_rows"), F.lit(0)).cast("bigint").alias("duplicated_rows"),
    )


def duplicated_columns(df: DataFrame, cols: Sequence[str], near: float = 0.95) -> DataFrame:
    """Same-type column pairs (a before b) equal on at least ``near`` of rows."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:] if types[a] == types[b]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "a string, b string, share double, exact boolean")
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(a).eqNullSafe(F.col(b))).alias(f"e{i}") for i, (a, b) in enumerate(pairs)])
    structs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                        F.try_divide(F.col(f"e{i}").cast("double"), F.col("_rows").cast("double")).alias("share"))
               for i, (a, b) in enumerate(pairs)]
    long = agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    return long.filter(F.col("share") >= F.lit(near)).withColumn("exact", F.col("share") == F.lit(1.0))


def constant_columns(df: DataFrame, cols: Sequence[str], near: float = 0.95) -> DataFrame:
    """Share of the most frequent value (NULL counts as a value) per column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.column", "_kv.value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("column").agg(F.max("n").alias("top"), F.sum("n").alias("rows"))
    out = column_frame(df.sparkSession, cols).join(top, "column", "left").orderBy("pos")
    share = F.try_divide(F.col("top").cast("double"), F.col("rows").cast("double"))
    return out.select("column", share.alias("top_share")).select(
        "column", "top_share", (F.col("top_share") == 1.0).alias("constant"), (F.col("top_share") >= F.lit(near)).alias("almost_constant")
    )


def swap_summary(orig: DataFrame, changed: DataFrame, a: str, b: str, key: str = C.KEY) -> DataFrame:
    """Rows, mean and first value (lowest key) of the swapped pair, before and after."""
    tagged = orig.select(key, a, b).withColumn("version", F.lit("original")).unionByName(
        changed.select(key, a, b).withColumn("version", F.lit("changed"))
    )
    agg = tagged.groupBy("version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(a).alias("mean_a"), F.avg(b).alias("mean_b"),
        F.min_by(F.col(a), F.col(key)).alias("first_a"), F.min_by(F.col(b), F.col(key)).alias("first_b"),
    )
    return agg.select(
        "version",
        F.explode(F.array(
            F.struct(F.lit(a).alias("feature"), F.col("mean_a").alias("mean"), F.col("first_a").cast("double").alias("first_value")),
            F.struct(F.lit(b).alias("feature"), F.col("mean_b").alias("mean"), F.col("first_b").cast("double").alias("first_value")),
        )).alias("s"),
        "rows",
    ).select("version", "s.feature", F.col("rows").cast("bigint").alias("rows"), "s.mean", "s.first_value")


def predicted_label(p: Column, t: float = C.DEFAULT_THRESHOLD) -> Column:
    return F.when(p.isNull(), F.lit(None)).when(p >= F.lit(t), F.lit(1)).otherwise(F.lit(0)).cast("int")
