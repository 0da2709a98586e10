"""Document fingerprints from the telling terms of each text: I-Match with randomised lexicons."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.text_arrays import grouped_sums, mixed, span_hashes, text_slices, word_spans
from lendwise.sources.tables import read_table

#: Buckets of the document-frequency table, which so has one size whatever the vocabulary.
BUCKETS = 1 << 18
LEXICONS = 64
LEVELS = 16


def document_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct word of each text, in row order."""
    start, end, bounds = word_spans(data, offsets)
    terms = span_hashes(data, start, end)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    _, first = np.unique(terms ^ mixed(row.astype(np.uint64) + np.uint64(1)), return_index=True)
    first.sort()
    return row[first], terms[first]


def bucket_of(terms: np.ndarray) -> np.ndarray:
    return (terms % np.uint64(BUCKETS)).astype(np.int64)


def telling_buckets(docs: DataFrame, text: str, low: float, high: float) -> np.ndarray:
    """Which buckets of terms have an inverse document frequency from ``low`` to ``high``, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, data, offsets in text_slices(batch.column(0)):
                counts += np.bincount(bucket_of(document_terms(data, offsets)[1]), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], rows))], names=["bucket", "n"]
        )

    table = docs.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    idf = np.log(max(1, n[bucket < 0].sum()) / n[bucket >= 0])
    inside = np.zeros(BUCKETS, dtype=bool)
    inside[bucket[bucket >= 0]] = (idf >= low) & (idf <= high)
    return inside


def lexicon_codes(row: np.ndarray, terms: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's level and its codes: one for each lexicon at that level and at the next sparser one.

    A lexicon of level L holds a random half of the one of level L - 1, so a
    2**-L share of all terms.  The level of a text is the one that leaves it one
    or two terms in each lexicon, whatever its length.  A code hashes the terms
    that the text has in a lexicon; it is 0 where there is none.
    """
    bounds = np.searchsorted(row, np.arange(rows + 1))
    count = np.diff(bounds)
    level = np.minimum(np.frexp(count)[1] - 1, LEVELS - 2).clip(0)
    weights, masks = mixed(terms ^ np.uint64(0x5851F42D4C957F2D)), np.full(len(terms), 2**64 - 1, dtype=np.uint64)
    codes = np.zeros((rows, 2, LEXICONS), dtype=np.uint16)
    at = level[row]
    picked = [masks.copy(), masks.copy()]
    for depth in range(1, int(level.max(initial=0)) + 2):
        masks &= mixed(terms + np.uint64(depth))
        picked[0][at == depth] = masks[at == depth]
        picked[1][at + 1 == depth] = masks[at + 1 == depth]
    for side in (0, 1):
        for k in range(LEXICONS):
            held = (picked[side] >> np.uint64(k)) & np.uint64(1)
            sums = grouped_sums((weights * held).view(np.int64), bounds).view(np.uint64)
            some = grouped_sums(held.view(np.int64), bounds) > 0
            codes[:, side, k] = np.where(some, np.maximum(mixed(sums + np.uint64(k)) >> np.uint64(48), 1), 0)
    return level, codes


def likeness(level: np.ndarray, codes: np.ndarray, other_level: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of the lexicons that find the same terms in both texts, among those that find any.

    Two texts are compared at the sparsest level that both have codes for; if
    there is none, their numbers of terms differ widely and the likeness is 0.
    """
    near = np.abs(level - other_level) <= 1
    n = np.arange(len(level))
    a = codes[n, (level >= other_level).astype(int) - (level > other_level)]
    b = other[n, (other_level >= level).astype(int) - (other_level > level)]
    any_terms = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    both_empty = (codes == other).all(axis=(1, 2)) & (level == other_level)
    return np.where(both_empty, 1.0, np.where(near & (any_terms > 0), same / np.maximum(any_terms, 1), 0.0))


def text_codes(column: pa.Array, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level and codes of every text.  A text without a telling term is known by all its terms."""
    levels, codes = [np.zeros(0, dtype=np.int64)], [np.zeros((0, 2, LEXICONS), dtype=np.uint16)]
    for first, end, data, offsets in text_slices(column):
        row, terms = document_terms(data, offsets)
        keep = telling[bucket_of(terms)]
        keep |= (np.bincount(row[keep], minlength=end - first) == 0)[row]
        level, code = lexicon_codes(row[keep], terms[keep], end - first)
        levels.append(level)
        codes.append(code)
    return np.concatenate(levels), np.concatenate(codes)


def printed(level: np.ndarray, codes: np.ndarray) -> list[str]:
    """Fingerprints as text: the level, then four hexadecimal digits for each lexicon."""
    raw = codes.astype(">u2").tobytes().hex()
    width = 8 * LEXICONS
    return [f"{x:x}:{raw[i * width : (i + 1) * width]}" for i, x in enumerate(level.tolist())]


def beside_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents dealt out in key order, each part followed by the first document of the next part as a guest.

    Only one text for each part is sent twice.  The part after the last is the first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(key, [i / parts for i in range(1, parts)], 10_000) if parts > 1 else F.lit(None)).first()
    cuts = sorted({c for c in (cuts[0] if cuts and cuts[0] else []) if c is not None})
    kind = docs.schema[key].dataType
    part = F.coalesce(F.size(F.filter(F.lit(cuts).cast(f"array<{kind.simpleString()}>"), lambda c: c < F.col("key"))), F.lit(0)) if cuts else F.lit(0)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("part", F.when(F.col("key").isNull(), 0).otherwise(part))
    firsts = sorted(tuple(r) for r in rows.groupBy("part").agg(F.min("key")).collect())  # one row for each part
    homes = {p: firsts[i - 1][0] for i, (p, _) in enumerate(firsts)}
    heads = spark.createDataFrame([(k, homes[p]) for p, k in firsts], f"head {kind.simpleString()}, home int")
    guests = rows.join(F.broadcast(heads), F.col("key").eqNullSafe(F.col("head"))).select("key", "text", F.col("home").alias("part"), F.lit(True).alias("guest"))
    return rows.withColumn("guest", F.lit(False)).union(guests).repartition(parts, "part").sortWithinPartitions("part", "guest", "key", "text")


def compare_edited(
    docs: DataFrame, low: float = 2.3, high: float = 30.0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint every text and the same text with its second half replaced by the start of the next document.

    Terms count where their inverse document frequency, ln(documents / documents
    that hold them), is from ``low`` to ``high``.  It is taken over all documents
    for buckets of terms, so terms that share a bucket share a frequency.  The
    default upper limit is above that of any term, so only frequent terms are cut.  Documents follow each other
    by ascending key (nulls first, equal keys by text), and the first follows the
    last.  A null text is empty; empty texts share one fingerprint.  A table
    with one document compares it with itself; an empty table gives no rows.

    Returns key, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the fingerprint to the edited text's and to the next document's.
    """
    telling = telling_buckets(docs, text, low, high)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
            last = table.slice(len(table) - 1)
            keys, texts, part, guest = (table.column(i).combine_chunks() for i in range(4))
            level, codes = text_codes(texts, telling)
            part = part.to_numpy(zero_copy_only=False)
            own = np.flatnonzero(~guest.to_numpy(zero_copy_only=False)[:-1] & (part[1:] == part[:-1]))
            plain = ["" if t is None else t for t in texts.to_pylist()]
            edited = [t[: len(t) - len(t) // 2] + plain[i + 1][: len(t) // 2] for i in own.tolist() for t in (plain[i],)]
            new_level, new_codes = text_codes(pa.array(edited, pa.large_string()), telling)
            yield pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(own)),
                    pa.array([len(plain[i]) for i in own.tolist()], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array(printed(level[own], codes[own]), pa.string()),
                    pa.array(printed(new_level, new_codes), pa.string()),
                    pa.array(likeness(level[own], codes[own], new_level, new_codes)),
                    pa.array(likeness(level[own], codes[own], level[own + 1], codes[own + 1])),
                ],
                names=["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return beside_next(docs, key, text).mapInArrow(
        run,
        f"key {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    ).withColumnRenamed("key", key)


def fingerprints_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and test each fingerprint against an edited text."""
    return compare_edited(read_table(spark, data_dir, "documents"))
