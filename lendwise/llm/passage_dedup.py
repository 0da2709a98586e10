"""Removal of word passages that an earlier document has, by suffix automata of reference shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.llm.text_arrays import expand, mixed, span_hashes, text_slices, word_spans
from lendwise.sources.tables import read_table

#: Bits of the filters of repeated hashes; the filters have this size whatever the input.
FILTER_BITS = 1 << 26
GRAM = 5
_STEPS = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, 1025, dtype=np.uint64)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        h += mixed(words[k : k + n] + _STEPS[k])
    return mixed(h)


def text_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[tuple, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and hashes of all words, the texts' bounds among them, and for each window of one text its first word, row and anchor.

    The anchor is the least hash of the window's short word sequences.  Equal
    windows have equal anchors, and neighbouring windows mostly share theirs.
    """
    start, end, bounds = word_spans(data, offsets)
    words = span_hashes(data, start, end)
    count = np.maximum(np.diff(bounds) - window + 1, 0)
    at, row = expand(bounds[:-1], count), np.repeat(np.arange(len(count)), count)
    grams = sequence_hashes(words, GRAM)
    anchor = np.full(max(0, len(words) - window + 1), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(window - GRAM + 1):
        np.minimum(anchor, grams[k : k + len(anchor)], out=anchor)
    return (start, end), words, bounds, at, row, anchor[at]


def has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spot = hashes & np.uint64(FILTER_BITS - 1)
    return ((bits[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1)).astype(bool)


def repeated_filter(docs: DataFrame, hashes_of: Callable) -> np.ndarray:
    """A bit filter of the hashes that ``hashes_of`` finds in more than one document, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                row, h = hashes_of(data, offsets)
                _, once = np.unique(h ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True)  # once for each document
                short = h[once] & np.uint64((1 << 40) - 1)  # enough for a filter, and smaller to send
                yield pa.RecordBatch.from_arrays([pa.array(short.view(np.int64))], names=["hash"])

    found = docs.select("text").mapInArrow(run, "hash bigint").groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    spot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    slots = found.select(F.shiftright(spot, 6).alias("slot"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    table = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most FILTER_BITS / 64 rows
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


class SuffixAutomaton:
    """All word sequences of the runs added so far, each with the first run that has it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [0]

    def _state(self, moves: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, p: int, q: int, word: bytes) -> int:
        """The state of the sequences that reach ``q`` from ``p`` or a shorter suffix."""
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1, self.first[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, run: list[bytes], first: int) -> None:
        last = 0
        for word in run:
            q = self.next[last].get(word)
            if q is not None:
                last = self._split(last, q, word)
                continue
            new, p = self._state({}, 0, self.length[last] + 1, first), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, self.next[p][word], word)
            last = new

    def first_of_windows(self, run: list[bytes], window: int, own: int) -> list[int]:
        """For each window of a run the first run that has it, ``own`` if none has: its matching statistics, cut at the window's length."""
        state = size = 0
        found = []
        for i, word in enumerate(run):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            if size >= window:
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                size = window
            if i >= window - 1:
                found.append(self.first[state] if size >= window else own)
        return found


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of consecutive windows that more than one document has and that share an anchor."""

    def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        *_, row, anchor = text_windows(data, offsets, window)
        fresh = np.ones(len(row), dtype=bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        return row[fresh], anchor[fresh]

    known = repeated_filter(docs, anchors)

    def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, words, _, at, row, anchor = text_windows(data, offsets, window)
        keep = has_bit(known, anchor)
        return row[keep], sequence_hashes(words, window)[at[keep]]

    repeated = repeated_filter(docs, windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2)):
                (begin, stop), words, bounds, at, row, anchor = text_windows(data, offsets, window)
                raw = data.tobytes()
                keep = has_bit(known, anchor)
                keep[keep] = has_bit(repeated, sequence_hashes(words, window)[at[keep]])
                at, row, anchor = at[keep], row[keep], anchor[keep]
                fresh = np.ones(len(at), dtype=bool)
                fresh[1:] = (at[1:] != at[:-1] + 1) | (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                head = np.flatnonzero(fresh)
                last = at[head] + np.diff(np.append(head, len(at))) + window - 2
                place = pa.array(row[head])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first).take(place),
                        batch.column(1).slice(first, end - first).take(place),
                        pa.array(at[head] - bounds[row[head]]),
                        pa.array(anchor[head].view(np.int64)),
                        pa.array([raw[a:b] for a, b in zip(begin[at[head]].tolist(), stop[last].tolist())], pa.binary()),
                    ],
                    names=["key", "version", "start", "anchor", "words"],
                )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "version", "text").mapInArrow(
        run, f"key {kind}, version bigint, start bigint, anchor bigint, words binary"
    )


def first_documents(runs: DataFrame, window: int) -> DataFrame:
    """For each different run, the rank-ordered first document of each of its windows.

    Runs with one anchor are a reference shard.  They stream through the shard's
    automaton in the order of their first documents; what it does not know yet
    is added to it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, machine, keys = None, SuffixAutomaton(), []
        for batch in batches:
            result = []
            for anchor, low, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                words = text.split()  # bytes are split at ASCII white space only
                if anchor != shard:
                    shard, machine, keys = anchor, SuffixAutomaton(), []
                found = machine.first_of_windows(words, window, len(keys))
                if len(keys) in found:
                    machine.add(words, len(keys))
                keys.append(low)
                result.append([keys[i] for i in found])
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(result, kind)], names=["run", "firsts"])

    import pyspark.sql.pandas.types as arrow_types

    kind = pa.list_(arrow_types.to_arrow_type(runs.schema["key"].dataType))
    distinct = runs.groupBy("run").agg(F.min("anchor").alias("anchor"), F.min("key").alias("low"), F.first("words").alias("words"))
    dealt = distinct.select("anchor", "low", "run", "words").repartition("anchor").sortWithinPartitions("anchor", "low", "run")
    return dealt.mapInArrow(run, f"run binary, firsts array<{runs.schema['key'].dataType.simpleString()}>")


def drop_repeated_passages(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts in a document with a smaller key.

    Words are runs of characters other than ASCII white space, unchanged; runs
    are judged on the input, whatever is removed elsewhere.  Returns key,
    n_words, n_removed and kept, the words left joined by single spaces.

    Two bit filters of fixed size leave only windows that several documents
    have.  These are cut into runs with one anchor, so equal windows meet in one
    reference shard, however the texts around them differ.  Each shard's suffix
    automaton tells the first document of every window.  It reads the words
    themselves, so nothing is removed because of equal hashes of unequal
    words.  A null or empty text has no words, and no rows give no rows.  Rows with equal keys do not remove from each other, and rows
    without a key are neither compared nor changed.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    runs = repeated_runs(rows.filter("key is not null"), window).withColumn("run", F.unhex(F.md5("words")))
    places_of_runs = written(runs.select("key", "version", "start", "run"), "repeated-runs")
    firsts = written(first_documents(runs, window), "first-documents")
    places = F.filter(F.transform("firsts", lambda k, i: F.when(k < F.col("key"), F.col("start") + i)), lambda i: i.isNotNull())
    hits = places_of_runs.join(firsts, "run").select("key", "version", places.alias("places")).filter(F.size("places") > 0)
    hits = hits.groupBy("key", "version").agg(F.flatten(F.collect_set("places")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, kept = [], [], []
            places = batch.column(2)
            for first, end, data, offsets in text_slices(batch.column(1)):
                start, stop, bounds = word_spans(data, offsets)
                raw = data.tobytes()
                for i in range(end - first):
                    a, b = start[bounds[i] : bounds[i + 1]], stop[bounds[i] : bounds[i + 1]]
                    cover = np.zeros(len(a) + 1, dtype=np.int64)
                    at = places[first + i].values
                    if at is not None:
                        at = np.unique(at.to_numpy())
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + window, -1)
                    left = np.cumsum(cover)[:-1] == 0
                    counts.append(len(a))
                    gone.append(int(len(a) - left.sum()))
                    kept.append(b" ".join([raw[x:y] for x, y in zip(a[left].tolist(), b[left].tolist())]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                names=["key", "n_words", "n_removed", "kept"],
            )

    joined = rows.join(hits, ["key", "version"], "left").select("key", "text", "places")
    kind = docs.schema[key].dataType.simpleString()
    return joined.mapInArrow(run, f"key {kind}, n_words bigint, n_removed bigint, kept string").withColumnRenamed("key", key)


def passage_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 13 words that earlier ones have; the text left is given by its SHA-256."""
    left = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
