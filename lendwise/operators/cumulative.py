"""Exact running totals, percentiles and as-of lookups that stay distributed.

Curves (ROC, precision-recall, threshold sweeps), earth mover's distances and
exact percentiles all need sums in value order over nearly unique values.  A
window partitioned only by model or column would put every value of the group
on one task; a global sort would funnel through one reducer.  Instead:

1. take one row per (group, distinct value) — a partial aggregate;
2. deal the rows by range of (group, value) and write them with the number of
   their range, so a group of any size fills as many ranges as it needs;
3. run the ordered window inside each (group, range);
4. add the totals of all earlier ranges, computed on the (group, range) table,
   which has at most one row for each group and one for each range.

The result is exact whatever the range boundaries are: boundaries only
decide how the work is spread, never what is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import materialize


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` treating NULL as equal to NULL; keeps the left copies of the keys."""
    if not cols:
        lk = left.withColumn("_one", F.lit(1))
        rk = right.withColumn("_one", F.lit(1))
        return lk.join(rk, "_one", how).drop("_one")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in cols])


def _in_ranges(df: DataFrame, order: Sequence, ranges: int | None) -> DataFrame:
    """Write the rows dealt by range of ``order``, with ``_bk``, the number of each row's range."""
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *order)
    return materialize(dealt.withColumn("_bk", F.spark_partition_id()), "ranges")


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in value order within each group.

    ``df`` must hold one row per (group, distinct value).  Adds ``cum_<c>`` and
    the group's total ``tot_<c>`` for each summed column, and ``prev_value`` and
    ``next_value``, the neighbouring distinct values in the chosen order (NULL at
    the ends).  ``ranges`` is the number of ranges, by default that of shuffles.
    """
    g, v = list(group_cols), F.col(value_col)
    order = v.desc() if descending else v.asc()
    d = _in_ranges(df, [*g, order], ranges)
    inside = Window.partitionBy(*g, "_bk").orderBy(order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = d.select(
        "*",
        *[F.sum(c).over(so_far).alias(f"_in_{c}") for c in sum_cols],
        F.lag(v).over(inside).alias("_lag_v"),
        F.lead(v).over(inside).alias("_lead_v"),
    )
    first_v, last_v = (F.max(v), F.min(v)) if descending else (F.min(v), F.max(v))
    per_range = d.groupBy(*g, "_bk").agg(*[F.sum(c).alias(f"_sum_{c}") for c in sum_cols], first_v.alias("_first_v"), last_v.alias("_last_v"))
    whole = Window.partitionBy(*g)
    in_turn = whole.orderBy("_bk")
    earlier = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *g,
        "_bk",
        *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_sum_{c}").over(whole).alias(f"tot_{c}") for c in sum_cols],
        F.lag("_last_v").over(in_turn).alias("_prev_last"),
        F.lead("_first_v").over(in_turn).alias("_next_first"),
    )
    return null_safe_join(rows, offsets, [*g, "_bk"]).select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[f"tot_{c}" for c in sum_cols],
        F.coalesce("_lag_v", "_prev_last").alias("prev_value"),
        F.coalesce("_lead_v", "_next_first").alias("next_value"),
    )


def last_known(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str, ranges: int | None = None) -> DataFrame:
    """Replace each NULL of ``value_col`` by the last value before it in order, within its group.

    With the rows of a table and the points to look up in one frame, this is an
    as-of join in which no point is paired with more than one row.
    """
    g, order = list(group_cols), list(order_cols)
    d = _in_ranges(df, [*g, *order], ranges)
    so_far = Window.partitionBy(*g, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = d.withColumn("_in", F.last(value_col, ignorenulls=True).over(so_far))
    known = F.when(F.col(value_col).isNotNull(), F.struct(*order))
    per_range = d.groupBy(*g, "_bk").agg(F.max_by(value_col, known).alias("_end"))
    earlier = Window.partitionBy(*g).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(*g, "_bk", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    return null_safe_join(rows, carried, [*g, "_bk"]).withColumn(value_col, F.coalesce("_in", "_before")).select(df.columns)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between the nearest ranks.

    For n non-null values sorted v[0..n-1], percentile p is
    v[lo] + (v[hi] - v[lo]) * (pos - lo) with pos = p (n - 1), lo = floor(pos),
    hi = ceil(pos).  Returns the group columns, ``n`` and one column per name,
    for every group that has a value.
    """
    g, v = list(group_cols), F.col(value_col)
    counts = df.filter(v.isNotNull()).groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_n"))
    rows = running_totals(counts, g, value_col, ["_n"], ranges=ranges)

    def at_rank(k):
        return F.max(F.when((k >= F.col("cum__n") - F.col("_n")) & (k < F.col("cum__n")), v))

    found = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("tot__n") - 1)
        found += [at_rank(F.floor(pos)).alias(f"_lo{i}"), at_rank(F.ceil(pos)).alias(f"_hi{i}"), F.max(pos - F.floor(pos)).alias(f"_part{i}")]
    picked = rows.groupBy(*g).agg(F.max("tot__n").alias("n"), *found)
    return picked.select(*g, "n", *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_part{i}")).alias(name) for i, name in enumerate(names)])
