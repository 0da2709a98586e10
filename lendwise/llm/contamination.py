"""Benchmark passages in training documents, found through a positional inverted index.

Everything here is DataFrame operations; a document is known by its key and a
hash of its text, so repeated rows share one search and keep their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.llm.url_filter import LOWER, UPPER
from lendwise.sources.tables import read_table

DOCUMENT = ["key", "version"]


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for a null text."""
    small = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def search_windows(benchmark: DataFrame, window: int, item: str, text: str) -> DataFrame:
    """Every run of ``window`` consecutive words of each item, or all its words if it has fewer."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item", "words", F.explode(starts).alias("at")).select("item", F.slice("words", F.col("at"), window).alias("phrase")).distinct()


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positions in the documents of each of the given terms, counted from 1."""
    places = docs.select("version", "key", F.posexplode(words_of(F.col("text"))).alias("place", "term"))
    return places.join(terms, "term").select("term", *DOCUMENT, (F.col("place") + 1).alias("place"))


def all_near(words: Column, start: Column, phrase: Column, slop: int) -> Column:
    """Whether each term of a phrase at ``start`` has a place of its own within ``slop`` words of its due place.

    Terms take their first free place in turn, which finds places for all if there are any.
    """

    def take(used: Column, offset: Column) -> Column:
        near = F.sequence(start + offset - slop, start + offset + slop)
        free = F.filter(near, lambda p: (F.get(words, p - 1) == F.get(phrase, offset)) & ~F.array_contains(used, p))
        return F.concat(used, F.slice(free, 1, 1))

    offsets = F.sequence(F.lit(0), F.size(phrase) - 1)
    return F.size(F.aggregate(offsets, F.array().cast("array<int>"), take)) == F.size(phrase)


def find_phrases(docs: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where each phrase occurs: phrase, document, start and whether it is ``exact``.

    The terms of the phrases are counted over all documents.  Each phrase is
    looked up by its two rarest terms: their postings, moved by the terms'
    offsets in the phrase, must meet at one start.  What is left is compared
    word by word.  With ``slop``, it is a proximity match (``exact`` is false)
    if every term has a place of its own up to so many words from where the
    phrase, laid on its rarest term, has it.
    """
    terms = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = written(terms.select("term").distinct(), "phrase-terms")
    places = docs.select(F.explode(words_of(F.col("text"))).alias("term"))
    counts = written(places.join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))), 1, 2).alias("rarest")
    looked_up = terms.join(counts, "term", "left").fillna(0, "n").groupBy("phrase").agg(rarest)
    one, two = F.col("rarest")[0], F.element_at("rarest", -1)
    looked_up = looked_up.filter(one["n"] > 0).select(
        "phrase", one["term"].alias("term"), one["offset"].alias("offset"), two["term"].alias("term2"), two["offset"].alias("offset2")
    )
    looked_up = written(looked_up, "phrase-plans")
    wanted = looked_up.select("term").union(looked_up.select("term2")).distinct()
    index = written(index_terms(docs, wanted), "postings")

    first = index.join(looked_up, "term").select(
        "phrase", *DOCUMENT, (F.col("place") - F.col("offset")).alias("start"), "term2", "offset2"
    )
    if slop:
        first = first.withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
    else:
        first = first.withColumn("shift", F.lit(0))
    first = first.withColumn("place", F.col("start") + F.col("offset2") + F.col("shift"))
    second = index.select(F.col("term").alias("term2"), F.col("key").alias("key2"), F.col("version").alias("version2"), "place")
    met = first.join(
        second,
        (first.version == second.version2) & first.key.eqNullSafe(second.key2) & (first.place == second.place) & (first.term2 == second.term2),
    )
    found = met.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "phrase")).alias("found"))
    other = found.select(F.col("key").alias("key2"), F.col("version").alias("version2"), "found")
    checked = docs.join(other, (docs.version == other.version2) & docs.key.eqNullSafe(other.key2)).select(
        *DOCUMENT, words_of(F.col("text")).alias("words"), "found"
    )
    same = lambda x: (x["start"] >= 1) & (F.slice("words", F.greatest(x["start"], F.lit(1)), F.size(x["phrase"])) == x["phrase"])
    if slop:
        checked = checked.withColumn("found", F.filter("found", lambda x: all_near(F.col("words"), x["start"], x["phrase"], slop)))
    checked = checked.select(*DOCUMENT, F.explode(F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["phrase"].alias("phrase"), same(x).alias("exact")))).alias("x"))
    rows = checked.select(*DOCUMENT, "x.*").distinct()
    return rows if slop else rows.filter("exact")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_in: int = 20,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    with_row: bool = False,
) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item.  A document is contaminated when at least one in ``one_in`` of its
    words is hit.  Returns key, n_words, n_hit, n_items, items_sha256 (the ids of the
    items found, sorted as text and joined by commas) and contaminated.

    A null or empty text has no words and is clean; items without words find
    nothing, and an item without an id finds words but is not listed.  Rows
    that repeat stay, each with its result; an empty benchmark finds nothing.
    With ``with_row`` all columns of the document follow as the struct ``row``.
    """
    whole = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if with_row else []
    documents = docs.select(*whole, F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    items = written(search_windows(benchmark, window, item, item_text), "benchmark-windows")
    hits = written(find_phrases(documents, items.select("phrase").distinct()), "benchmark-hits")
    end = F.col("start") + F.size("phrase") - 1
    spans = hits.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", end.alias("end"))).alias("spans"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"])))))
    named = hits.select(*DOCUMENT, "phrase").distinct().join(items, "phrase").groupBy(*DOCUMENT).agg(F.sort_array(F.collect_set("item")).alias("items"))
    named = named.select(F.col("key").alias("key3"), F.col("version").alias("version3"), "items")
    spans = spans.select(*DOCUMENT, hit.cast("bigint").alias("n_hit"))
    result = spans.join(named, spans.key.eqNullSafe(named.key3) & (spans.version == named.version3)).select(
        F.col("key").alias("key2"), F.col("version").alias("version2"), "n_hit", "items"
    )
    counted = documents.select(*["row"][: len(whole)], *DOCUMENT, F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    joined = counted.join(result, counted.key.eqNullSafe(result.key2) & (counted.version == result.version2), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return joined.select(
        F.col("key").alias(key),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
        *["row"][: len(whole)],
    )


def contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
