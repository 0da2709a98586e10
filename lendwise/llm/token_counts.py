"""Token counts of documents by byte-pair merging, without producing ids."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.text_arrays import ChunkMemory, grouped_sums, chunk_spans, text_slices
from lendwise.llm.tokens import tokenizer_path
from lendwise.sources.tables import read_table

#: How byte-level vocabularies split text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_memories: dict[str, ChunkMemory] = {}


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left when the lowest-ranked adjacent pair (the leftmost of equals) is merged until none is left.

    Symbols are a linked list; the pairs wait in a heap.  A pair whose symbols
    have changed since it was pushed is skipped.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get((a, b))) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != a or symbols[j] != b:
            continue
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((a + b, symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, a + b, symbols[k]))
        h = before[i]
        if h >= 0 and (r := ranks.get((symbols[h], a + b))) is not None:
            heapq.heappush(heap, (r, h, symbols[h], a + b))
    return left


def count_memory(path: str) -> ChunkMemory:
    """The worker's memory of chunk token counts for one byte-level tokenizer file."""
    if path not in _memories:
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        symbols = byte_symbols()
        words = regex.compile(WORD_PATTERN)
        whole = [t["content"] for t in spec["added_tokens"]]
        special = regex.compile("|".join(map(regex.escape, whole))) if whole else None

        def count(chunk: str) -> int:
            total = 0
            for k, part in enumerate(special.split(chunk)) if special else [(0, chunk)]:
                total += k > 0  # the special token before this part is one token
                for word in words.findall(part):
                    total += merged_length([symbols[b] for b in word.encode()], ranks)
            return total

        _memories[path] = ChunkMemory(lambda chunks: [(count(c),) for c in chunks])
    return _memories[path]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is a byte-level BPE file.  A special string of the file inside
    a text is one token.  Each word starts as its bytes; merging pops the
    lowest-ranked adjacent pair from a heap, so its count is the bytes minus the
    merges.  A null text counts as empty: no bytes, no tokens.  Repeated keys
    stay repeated; an empty table gives no rows; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = count_memory(tokenizer)
        for batch in batches:
            sizes, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for _, _, data, offsets in text_slices(batch.column(1)):
                start, end, bounds = chunk_spans(data, offsets)
                sizes.append(np.diff(offsets))
                if len(start):
                    slots = memory.slots_of(data, start, end)
                    counts.append(grouped_sums(memory.values[memory.first[slots]], bounds))
                else:
                    counts.append(np.zeros(len(offsets) - 1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(counts))],
                names=["key", "n_bytes", "n_tokens"],
            )

    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, n_bytes bigint, n_tokens bigint"
    )
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document against a context of 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
