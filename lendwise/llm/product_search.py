"""Exact search for the vectors with the largest inner products.

An inner product is at most the product of both lengths, and it is that times
the cosine.  So vectors are cut into buckets by length, longest first, and the
longest bucket gives each query a score that its results must reach.  In every
other bucket this asks for a least cosine: where it is high, few vectors agree
with the query in its largest components; where it is low, only lengths exclude
any.  The vectors left are compared by their exact products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.sources.tables import read_table

#: Vector components in a bucket, and in a block of queries.
CELLS = 1 << 19
#: From this least cosine on, single components are looked at.
HIGH_COSINE = 0.8
FOCUS = 4
#: Room for rounding errors, so that no bound excludes a vector it should not.
SLACK = 1e-9
RESULT = "query bigint, key bigint, score bigint"


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def in_steps(vector: Column, steps: int) -> Column:
    """The components as whole numbers: floor(steps * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector; components that a shorter vector lacks are 0."""
    lists = column.combine_chunks()
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def best_in_bucket(vectors: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """For each query, up to ``k`` best vectors of a bucket (more if scores tie) that reach the score it asks for."""
    rows, asked = matrix(vectors["vector"], width), matrix(queries["vector"], width)
    keys, ids = vectors["key"].to_numpy(), queries["key"].to_numpy()
    lengths, own = vectors["length"].to_numpy(), queries["length"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    rows, keys, lengths = rows[order], keys[order], lengths[order]
    least = queries["least"].cast(pa.float64()).fill_null(-math.inf).to_numpy()
    if len(rows) and len(asked) and lengths[0] * own.max() < 2**53:
        rows, asked = rows.astype(np.float64), asked.astype(np.float64)  # such products are exact, and faster
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def verify(some: np.ndarray, among: np.ndarray | slice) -> None:
        scores = asked[some] @ rows[among].T
        other = keys[among] != ids[some, None]
        reach = other & (scores >= least[some, None])
        if scores.shape[1] > k + 1:  # the query's own row may be one more
            reach &= scores >= np.partition(np.where(other, scores, -math.inf), -k, axis=1)[:, [-k]]
        q, v = np.nonzero(reach)
        found.append((ids[some][q], keys[among][v], scores[q, v].astype(np.int64)))

    longest = lengths[0] if len(lengths) else 0.0
    bound = own * longest
    cosine = np.where(bound > 0, least / np.where(bound > 0, bound, 1), np.where(least > 0, math.inf, -math.inf))
    possible = cosine <= 1 + SLACK
    by_component = np.flatnonzero(possible & (cosine >= HIGH_COSINE))
    if len(by_component):
        units = rows / np.maximum(lengths, SLACK)[:, None]
        sorted_by: dict[int, np.ndarray] = {}
        for i in by_component:
            unit, c = asked[i] / own[i], min(cosine[i], 1.0)
            ranges = []
            for f in np.argsort(-np.abs(unit))[:FOCUS]:
                if f not in sorted_by:
                    sorted_by[f] = np.argsort(units[:, f])
                # Within the angle of c around the query, this component lies so far from c times the query's.
                spread = math.sqrt((1 - min(unit[f] ** 2, 1)) * (1 - c**2)) + math.sqrt(SLACK)
                least_value = -math.inf if unit[f] <= -c else c * unit[f] - spread
                most_value = math.inf if unit[f] >= c else c * unit[f] + spread
                low, high = np.searchsorted(units[sorted_by[f], f], [least_value, most_value])
                ranges.append((high - low, f, low, high))
            _, f, low, high = min(ranges)
            verify(np.array([i]), sorted_by[f][low:high])
    by_length = np.flatnonzero(possible & (cosine < HIGH_COSINE))
    shortest = np.where(own > 0, least / np.where(own > 0, own, 1), -math.inf) * (1 - SLACK)
    reached = np.searchsorted(-lengths, -shortest[by_length], side="right")
    by_length = by_length[np.argsort(reached, kind="stable")]
    reached = np.sort(reached)
    for i in range(0, len(by_length), 128):
        verify(by_length[i : i + 128], slice(0, reached[i : i + 128].max()))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
    return pa.table(dict(zip(["query", "key", "score"], map(pa.array, columns))))


def blocks_of(cells: int) -> int:
    return max(1, math.ceil(cells / CELLS))


def search_buckets(vectors: DataFrame, queries: DataFrame, buckets: range, blocks: int, width: int, k: int) -> DataFrame:
    """Every block of queries meets every one of the given buckets in a group of its own."""
    if not len(buckets):
        return vectors.sparkSession.createDataFrame([], RESULT)
    every = lambda n, last: F.explode(F.sequence(F.lit(n), F.lit(last)))
    rows = vectors.filter(F.col("bucket").between(buckets[0], buckets[-1])).withColumn("block", every(0, blocks - 1))
    asked = queries.withColumn("bucket", every(buckets[0], buckets[-1]))
    pairs = rows.groupBy("bucket", "block").cogroup(asked.groupBy("bucket", "block"))
    return pairs.applyInArrow(lambda left, right: best_in_bucket(left, right, width, k), RESULT)


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", steps: int = 1024
) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each row that ``is_query`` marks.

    Components count as whole numbers, floor(steps * x), so scores are exact
    integers; their sums must fit into 64 bits.  Returns query, rank (from 1), key
    and score; equal scores are ranked by ascending key.

    Rows without a key, without a vector, or with a component that is null or not
    finite take no part.  A vector with fewer components than others has 0 in
    the rest.  Rows that repeat a key are listed each for itself and never for
    that key; a query row that repeats whole is searched once.  An empty table gives no rows.
    """
    usable = vectors.filter(F.col(key).isNotNull() & finite(F.col(vector)))
    rows = usable.select(F.col(key).cast("bigint").alias("key"), in_steps(F.col(vector), steps).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = lambda total, x: total + x.cast("double") * x
    rows = rows.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), square)))
    count, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    buckets, blocks = blocks_of(count * (width or 1)), blocks_of(asking * (width or 1))
    # Equal lengths are cut by key, so a length that many vectors share fills as many buckets as it needs.
    dealt = rows.repartitionByRange(buckets, F.col("length").desc(), "key").withColumn("bucket", F.spark_partition_id())
    dealt = written(dealt, "length-buckets")
    buckets = dealt.agg(F.max("bucket")).first()[0]
    queries = dealt.filter("asks").select("key", "vector", "length").distinct()
    queries = written(queries.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")), "query-vectors")
    candidates = dealt.select("key", "vector", "length", "bucket")
    first = search_buckets(candidates, queries.withColumn("least", F.lit(None).cast("bigint")), range(1), blocks, width or 1, k)
    best_first = Window.partitionBy("query").orderBy(F.col("score").desc(), "key")
    first = written(first.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k), "longest-bucket")
    asked = first.filter(F.col("rank") == k).select(F.col("query").alias("key"), F.col("score").alias("least"))
    rest = search_buckets(candidates, queries.join(asked, "key", "left"), range(1, (buckets or 0) + 1), blocks, width or 1, k)
    ranked = first.drop("rank").unionByName(rest).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query", "rank", "key", "score")


def product_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    embeddings = read_table(spark, data_dir, "embeddings")
    found = largest_products(embeddings, F.col("vec_id") % 100 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
