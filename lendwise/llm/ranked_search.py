"""The best documents for each of many items by term weights, searched in reverse.

The items are few and the documents many, so the inverted index is built over
the items and sent to every task.  Documents stream past it: each one's term
counts are looked up in the index, add to the scores of the items that hold the
terms, and enter the item's heap of its best documents so far.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.llm.text_arrays import expand
from lendwise.operators.cumulative import running_totals
from lendwise.sources.tables import read_table

#: Digits, ASCII letters and whatever lies beyond ASCII, in UTF-8 with A-Z in lower case.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: How strongly a document's length lowers its score, in percent.
LENGTH_PERCENT = 75
#: Scores worked out at a time in a task.
SCORES = 1 << 21


class ItemIndex:
    """Inverted index of a block of items: for each term, the items that hold it and how often.

    Terms and items are known by their places in ``terms`` and ``items``; the
    postings of term t are ``item[first[t]:first[t + 1]]`` and ``times`` likewise.
    """

    def __init__(self, texts: list[tuple[int, bytes]]) -> None:
        counts = [Counter(TERM.findall(text.lower())) for _, text in texts]
        self.items = [number for number, _ in texts]
        self.terms = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        postings = sorted((self.terms[term], i, n) for i, found in enumerate(counts) for term, n in found.items())
        term, self.item, self.times = np.array(postings, dtype=np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))


def item_blocks(items: DataFrame, item: str, text: str, block_bytes: int) -> DataFrame:
    """Number the distinct items and cut them into blocks of about ``block_bytes`` of text, so that any index stays small."""
    rows = items.select(F.col(item).alias("item"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).distinct()
    rows = written(rows.withColumn("number", F.monotonically_increasing_id()), "search-items")
    sizes = running_totals(rows.select("number", F.length("text").alias("size")), [], "number", ["size"])
    return written(rows.join(sizes.select("number", F.floor(F.col("cum_size") / block_bytes).alias("block")), "number"), "item-blocks")


def term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """For each document (``key``, ``text`` as bytes): its number of terms, and how often it holds each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, codes, times = [], [], []
            for text in batch.column(1):
                counts = Counter(TERM.findall((text.as_py() or b"").lower()))
                found = counts.keys() & known.keys()
                lengths.append(counts.total())
                codes.append([known[term] for term in found])
                times.append([counts[term] for term in found])
            arrays = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(codes, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "n_terms", "terms", "times"])

    return docs.mapInArrow(run, "key bigint, n_terms bigint, terms array<int>, times array<int>")


def best_of_tasks(counts: DataFrame, index: ItemIndex, weights: np.ndarray, documents: int, all_terms: int, k: int) -> DataFrame:
    """Stream the documents' counts past the index; each task returns its ``k`` best documents of each item."""
    shared = counts.sparkSession.sparkContext.broadcast((index.first, index.item, index.times, weights, len(index.items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, items, times, weight, n_items = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        # Score and key of the worst document in each full heap: what a newcomer has to beat.
        least, last_key = np.zeros(n_items, dtype=np.int64), np.full(n_items, np.iinfo(np.int64).min)
        for batch in batches:
            keys, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            held, often = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
            code, bounds = held.flatten().to_numpy(), np.append(0, np.cumsum(held.value_lengths().to_numpy()))
            shortening = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // all_terms
            doc = np.repeat(np.arange(len(keys)), np.diff(bounds))
            worth = weight[code] * (1_000_000_000 * often // (1000 * often + 8 * shortening[doc]))
            postings = first[code + 1] - first[code]
            work = np.append(0, np.cumsum(postings))[bounds] + n_items * np.arange(len(keys) + 1)
            start = 0
            while start < len(keys):
                end = max(start + 1, int(np.searchsorted(work, work[start] + SCORES, side="right")) - 1)
                part = slice(bounds[start], bounds[end])
                at = expand(first[code[part]], postings[part])
                cell = np.repeat((doc[part] - start) * n_items, postings[part]) + items[at]
                scores = np.zeros((end - start) * n_items, dtype=np.int64)
                np.add.at(scores, cell, np.repeat(worth[part], postings[part]) * times[at])
                scores = scores.reshape(-1, n_items)
                near = scores >= np.maximum(least, 1)
                if end - start > k:
                    near &= scores >= np.partition(scores, end - start - k, axis=0)[end - start - k]
                near &= (scores > least) | (keys[start:end, None] < last_key)
                for d, i in zip(*np.nonzero(near)):
                    heap, entry = heaps[i], (int(scores[d, i]), -int(keys[start + d]))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[i], last_key[i] = heap[0][0], -heap[0][1]
                start = end
        rows = [(i, -key, score) for i, heap in enumerate(heaps) for score, key in heap]
        columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "key", "score"])

    return counts.mapInArrow(run, "place bigint, key bigint, score bigint")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """The ``k`` documents with the highest score for each item: item, rank, key and score.

    A term counts more the fewer documents hold it and the more often this one
    does, less in a longer document, and again each time it stands in the item.
    With N documents that have terms, L terms in them, n in this one, df
    documents with the term and tf occurrences, the score is the sum of
    ``floor(1000 ln((2N + 2) / (2 df + 1))) * (10**9 tf div (1000 tf + 8 m))``,
    where ``m = 25 + 75 n N div L``.  Equal scores are ranked by ascending key;
    documents that share no telling term with an item are not listed.

    Keys are whole numbers; a document without one counts in N, L and df but is
    not listed.  Rows that repeat are documents of their own.  Items equal in id
    and text are one, others are searched each for itself.  Null and empty texts
    have no terms; with either table empty there are no rows.  Items are taken in
    blocks of ``block_bytes`` of text, each of which reads the documents once.
    """
    spark = docs.sparkSession
    blocks = item_blocks(items, item, item_text, block_bytes)
    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
    parts = []
    for row in blocks.select("block").distinct().orderBy("block").collect():
        index = ItemIndex([(r["number"], bytes(r["text"])) for r in blocks.filter(F.col("block") == row["block"]).collect()])
        counts = written(term_counts(texts, index.terms), "term-counts")
        documents, all_terms = counts.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not documents or not index.terms:
            continue
        holding = np.zeros(len(index.terms), dtype=np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        best = best_of_tasks(counts.filter("key IS NOT NULL"), index, weights, documents, all_terms, k)
        numbers = spark.createDataFrame(list(enumerate(index.items)), "place bigint, number bigint")
        parts.append(written(best.join(F.broadcast(numbers), "place").select("number", "key", "score"), "task-heaps"))
    names = [F.col("item").alias(item), "rank", F.col("key").alias(key), "score"]
    if not parts:
        return blocks.select("item", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("score")).filter("false").select(names)
    heaps = parts[0]
    for part in parts[1:]:
        heaps = heaps.union(part)
    # Merged in two steps, as the number of heaps of an item grows with the number of tasks.
    best_first = [F.col("score").desc(), F.col("key")]
    some = Window.partitionBy("number", F.pmod("key", F.lit(64))).orderBy(*best_first)
    merged = heaps.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
    merged = merged.withColumn("rank", F.row_number().over(Window.partitionBy("number").orderBy(*best_first))).filter(F.col("rank") <= k)
    return merged.join(blocks.select("number", "item"), "number").select(names)


def ranked_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
