"""Groups of near-duplicate documents: fast similarity sketches, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.llm.text_arrays import expand, mixed, span_hashes, text_slices, word_spans
from lendwise.sources.tables import read_table

#: The first BANDS x ROWS bins make the bands.  Two texts of similarity 0.85 share no band about once in 10**8 pairs.
BANDS, ROWS = 32, 5
#: All bins together estimate a similarity to within about 0.013.
BINS = 1024
#: Sketches in memory at one time.
BLOCK = 2048
SHINGLE = 5
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_STEPS = np.uint64(0x9E3779B97F4A7C15) * np.arange(2 * BINS + 1, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct five-word shingles, sorted within the text, and the texts' bounds.

    A text of fewer words is one shingle; one without words has none.
    """
    small = _LOWER[data]
    start, end, bounds = word_spans(small, offsets)
    words = span_hashes(small, start, end)
    count = np.diff(bounds)
    places = np.maximum(count - SHINGLE + 1, np.minimum(count, 1))
    at, row = expand(bounds[:-1], places), np.repeat(np.arange(len(count)), places)
    last = bounds[1:][row]
    h = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE):
        inside = at + k < last
        h[inside] += mixed(words[at[inside] + k] + _STEPS[k + 1])
    h = mixed(h)
    order = np.lexsort((h, row))
    h, row = h[order], row[order]
    fresh = np.ones(len(h), dtype=bool)
    fresh[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    h, row = h[fresh], row[fresh]
    return h, np.searchsorted(row, np.arange(len(count) + 1))


def similarity_sketches(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Fast similarity sketches: the least hash that lands in each bin, for every set.

    In each round every element falls into one random bin; a bin keeps the least
    hash of the first round that reaches it.  After BINS rounds, round BINS + i
    sends all elements to bin i, so every bin of a set that is not empty fills.
    """
    rows, unset = len(bounds) - 1, np.iinfo(np.uint64).max
    sketch = np.full(rows * BINS, unset, dtype=np.uint64)
    missing = np.full(rows, BINS)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    elements = sets
    for turn in range(2 * BINS):
        if not len(elements):
            break
        h = mixed(elements + _STEPS[turn + 1])
        spot = (h % np.uint64(BINS)).astype(np.int64) if turn < BINS else np.full(len(h), turn - BINS)
        spot += row * BINS
        hit = sketch[spot] == unset
        spot = spot[hit]
        np.minimum.at(sketch, spot, h[hit])
        missing -= np.bincount(np.unique(spot) // BINS, minlength=rows)
        unfilled = missing[row] > 0
        if not unfilled.all():
            elements, row = elements[unfilled], row[unfilled]
    return sketch.reshape(rows, BINS)


def bands_and_bits(sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each sketch's bands, and two bits of each of its bins.

    A bin's number follows from its hash, so the bits are taken after mixing anew.
    """
    bands, bits = [], []
    for first in range(0, len(bounds) - 1, BLOCK):
        part = bounds[first : first + BLOCK + 1]
        values = mixed(similarity_sketches(sets[part[0] : part[-1]], part - part[0]) + _STEPS[1 : BINS + 1])
        bands.append(mixed(values[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64)))
        bits.append(((values & np.uint64(3)).reshape(-1, BINS // 32, 32) << (2 * np.arange(32, dtype=np.uint64))).sum(axis=2, dtype=np.uint64))
    return np.concatenate(bands), np.concatenate(bits)


def as_lists(values: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    flat = pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """For each (key, text): n_shingles, the set's 128-bit hash, band hashes and two bits of every bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                sets, bounds = shingle_sets(data, offsets)
                bands, bits = bands_and_bits(sets, bounds)
                sums = np.zeros((len(sets) + 1, 2), dtype=np.uint64)
                np.cumsum(np.stack([mixed(sets), mixed(sets ^ _STEPS[1])], axis=1), axis=0, out=sums[1:])
                whole = sums[bounds[1:]] - sums[bounds[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(bounds)), as_lists(whole), as_lists(bands), as_lists(bits)],
                    names=["key", "n_shingles", "whole", "bands", "bits"],
                )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n_shingles bigint, whole array<bigint>, bands array<bigint>, bits array<bigint>")


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (2, 3):
                sets = []
                for _, _, data, offsets in text_slices(batch.column(column)):
                    h, bounds = shingle_sets(data, offsets)
                    sets += [h[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                sides.append(sets)
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)], dtype=np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(*sides)], dtype=np.int64)
            yield batch.select([0, 1]).filter(pa.array((100 * common >= percent * (total - common)) & (common > 0)))

    one, two = (texts.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    joined = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(run, pairs.select("a", "b").schema)


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: node, component.

    Each round takes the least label among a node's neighbours and then the label
    of that label, so long chains halve.  The labels are written after a round.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        label_of = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        new = written(lower.join(label_of, "next", "left").select("node", "old", F.least("next", "jump").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.filter("component <> old").isEmpty():
            return labels


def agree(one: str, two: str, bins: int, share: float) -> Column:
    """Whether so many of the first bins have equal bits as a similarity of ``share`` gives, less five standard deviations."""
    expected = share + (1 - share) / 4
    differing = F.lit(0)
    for k in range(bins // 32):
        x = F.col(one)[k].bitwiseXOR(F.col(two)[k])
        differing += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return differing <= bins * (1 - expected) + 5 * (bins * expected * (1 - expected)) ** 0.5


def find_links(nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Component of every linked node, where ``nodes`` are different shingle sets with their bands.

    Sets that share a band are candidates.  First each is compared with one
    member of its band, the one that shares most bands with others, which is the
    original where copies were made from one.  What this joins needs no more
    comparisons.  Then sets of one band that are still apart are compared, save
    those whose sketches differ too much for the similarity; only sets outside
    the band's largest component start such a comparison.
    """
    spread = nodes.select("node", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = written(spread.join(shared, "band"), "band-members")
    central = members.groupBy("node").agg(F.sum("n").alias("score"))
    leaders = members.join(central, "node").groupBy("band").agg(F.max_by("node", F.struct("score", "node")).alias("b"))
    stars = members.select("band", F.col("node").alias("a")).join(leaders, "band").filter("a <> b").select("a", "b").distinct()
    links = written(verified(stars, texts, percent), "links")
    found = components(links)

    placed = members.select("band", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = written(placed, "placed-members")
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    apart = placed.join(largest.filter("parts > 1").drop("parts"), "band").join(nodes.select("node", "n_shingles", "bands", "bits"), "node")
    apart = written(apart, "apart-members")
    start = apart.filter("component <> largest").select(
        "band", "largest", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "n_shingles", "bands", "bits")]
    )
    other = apart.select(F.col("band").alias("band_b"), *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "n_shingles", "bands", "bits")])
    # Two sets that both start comparisons in a band meet there once.
    alike = (F.col("component_b") == F.col("largest")) | (F.col("node_a") < F.col("node_b"))
    alike &= 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    for bins in (BINS // 8, BINS):  # a part of the sketch settles most pairs
        alike &= agree("bits_a", "bits_b", bins, percent / 100)
    # Of all bands that two sets share, only the least one makes the pair.
    alike &= F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band")
    rest = start.join(other, (F.col("band") == F.col("band_b")) & (F.col("component_a") != F.col("component_b")) & alike)
    rest = rest.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    more = written(verified(rest, texts, percent), "links")
    if more.isEmpty():
        return found
    return components(links.union(more))


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose sets of five-word shingles have a similarity of ``percent`` / 100 or more.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  Returns key, n_shingles, component_id (the least key that can be
    reached over links) and kept, which is true for one document of each
    component.  Documents with equal sets count once in all comparisons.

    A text without words, or null, is linked with nothing.  Rows that share a
    key are one document of several texts.  A row without a key is linked with
    nothing, has no component_id and is kept.
    """
    pairs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketched = written(sketch_documents(pairs), "sketches")
    usable = sketched.filter("n_shingles > 0 and key is not null")
    nodes = usable.groupBy("whole").agg(F.min("key").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "bits")])
    nodes = written(nodes, "shingle-sets")
    found = find_links(nodes, pairs.filter("key is not null"), percent)
    first = nodes.select("whole", "node").join(found, "node", "left").select("whole", F.coalesce("component", "node").alias("least"))
    joined = sketched.join(first, "whole", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("least", "key")).otherwise(F.col("key"))
    return joined.select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
