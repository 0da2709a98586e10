"""Packing of documents into training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.llm.text_arrays import text_slices
from lendwise.llm.tokens import id_memory, tokenizer_path, with_end
from lendwise.sources.tables import read_table

Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], sizes: list[int], capacity: int) -> Bins:
    """Put each item into the fullest bin that has room for it, or a new one."""
    room = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in items:
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(i)
        else:
            left, k = capacity, len(bins)
            bins.append([i])
        insort(room, (left - sizes[i], k))
    return bins


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, the more unevenly filled ones, as they can still be emptied."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(one: Bins, other: Bins, sizes: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """Inject whole well-filled bins of ``other`` into ``one``.

    Bins of ``one`` that share a document with them go, and so do a few of its
    emptiest; their other documents are placed again by best fit, largest first.
    """
    fill = np.array([sum(sizes[i] for i in b) for b in other])
    full = np.argsort(-fill, kind="stable")[: max(1, len(other) // 2)]
    taken = [other[k] for k in rng.choice(full, max(1, len(full) // 4), replace=False)]
    inside = {i for b in taken for i in b}
    kept = [b for b in one if inside.isdisjoint(b)]
    kept.sort(key=lambda b: -sum(sizes[i] for i in b))
    kept = kept[: max(0, len(kept) - 1 - len(kept) // 20)]
    held = inside.union(*kept)
    displaced = sorted((i for b in one for i in b if i not in held), key=lambda i: -sizes[i])
    return best_fit([list(b) for b in taken + kept], displaced, sizes, capacity)


def evolve(
    sizes: list[int], seeds: list[Bins], capacity: int, rng: np.random.Generator, population: int, generations: int
) -> Bins:
    """The best packing that an island finds, starting from ``seeds``.

    It stops at once when the bins are as few as the sum of the sizes allows.
    """
    least = -(-sum(sizes) // capacity)
    group = list(seeds)
    while len(group) < population and not any(len(b) <= least for b in group):
        noise = rng.uniform(1, 1 + 0.1 * bool(group), len(sizes))  # the first is plain best fit, largest first
        group.append(best_fit([], np.argsort(-np.array(sizes) * noise, kind="stable").tolist(), sizes, capacity))
    score = lambda bins: fitness(bins, sizes, capacity)
    group.sort(key=score, reverse=True)
    for _ in range(generations):
        if len(group[0]) <= least or len(group) < 2:
            break
        a, b = rng.choice(len(group), 2, replace=False)
        child = crossover(group[a], group[b], sizes, capacity, rng)
        group = sorted([*group, child], key=score, reverse=True)[:population]
    return group[0]


def as_places(bins: Bins, n: int) -> list[int]:
    """The bin of each item."""
    places = np.zeros(n, dtype=np.int32)
    for k, b in enumerate(bins):
        places[b] = k
    return places.tolist()


def as_bins(places: list[int]) -> Bins:
    """The items of each bin."""
    bins: Bins = [[] for _ in range(max(places, default=-1) + 1)]
    for i, k in enumerate(places):
        bins[k].append(i)
    return bins


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut where they are longer than a sequence.

    All pieces of a cut document but the first are as long as a sequence.
    Returns key, piece, start, length and the CRC-32 of the piece's ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = id_memory(tokenizer)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, bounds = with_end(*memory.of(data, offsets), end_id)
                total = np.diff(bounds)
                count = -(-total // capacity)
                row = np.repeat(np.arange(end - first), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                head = (total - 1) % capacity + 1
                start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[row])
                at, raw = 4 * (bounds[row] + start), memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    names=["key", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 0,
    capacity: int = 2048,
    block: int = 8192,
    islands: int = 2,
    epochs: int = 2,
    population: int = 4,
    generations: int = 12,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as can be found.

    Pieces as long as a sequence are sequences of their own.  The others are
    dealt into blocks of about ``block`` pieces, each a packing problem that one
    task can hold.  Every block is evolved on several islands at once, each with
    its own population; after an epoch an island receives the best packing of
    its neighbour, and at the end the best of the islands counts.

    Returns one row for each piece: key, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id and offset, its place in the sequence.
    A null text is an empty document, which is just the end id.  Repeated keys
    are packed as documents of their own; an empty table gives no rows.
    """
    pieces = written(
        token_pieces(docs, tokenizer, end_id, capacity, key, text).withColumn("row", F.monotonically_increasing_id()), "pieces"
    )
    part = F.col("length") < capacity
    blocks = max(1, -(-pieces.filter(part).count() // block))
    dealt = pieces.filter(part).select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), "length", "row")
    problems = written(
        dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "row")), asc=False).alias("items")), "packing-blocks"
    )

    def live(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = []
            for number, island, epoch, sizes, guests in zip(batch.block, batch.island, batch.epoch, batch.sizes, batch.guests):
                rng = np.random.default_rng([int(number), int(island), int(epoch)])
                seeds = [as_bins(list(g)) for g in guests]
                best = evolve([int(s) for s in sizes], seeds, capacity, rng, population, generations)
                places.append(as_places(best, len(sizes)))
            yield pd.DataFrame({"block": batch.block, "island": batch.island, "places": places})

    island = F.explode(F.sequence(F.lit(0), F.lit(islands - 1)))
    sizes = problems.select("block", F.col("items.length").alias("sizes"))
    tasks = blocks * islands
    elites = None
    for epoch in range(epochs):
        here = sizes.withColumn("island", island)
        if elites is None:
            here = here.withColumn("guests", F.expr("cast(array() as array<array<int>>)"))
        else:
            travelling = elites.select("block", "island", "places").union(
                elites.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).cast("int"), "places")
            )
            here = here.join(travelling.groupBy("block", "island").agg(F.collect_list("places").alias("guests")), ["block", "island"])
        here = here.withColumn("epoch", F.lit(epoch)).repartition(tasks, "block", "island")
        elites = written(here.mapInPandas(live, "block bigint, island int, places array<int>"), "packing-elites")
    best = elites.groupBy("block").agg(F.min_by("places", F.struct(F.array_max("places"), "island")).alias("places"))
    placed = problems.join(best, "block").select("block", F.explode(F.arrays_zip("items", "places")).alias("x"))
    placed = placed.select(
        F.col("x.items.row").alias("row"),
        F.col("x.items.length").alias("length"),
        (F.col("block") * F.lit(1 << 32) + F.col("x.places")).alias("sequence_id"),
    )
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("row", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    columns = [F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    whole = pieces.filter(~part).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("bigint")})
    return pieces.filter(part).join(placed, "row").select(*columns).union(whole.select(*columns))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
