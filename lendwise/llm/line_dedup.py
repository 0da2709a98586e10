"""Removal of passages of lines that repeat an earlier document.

Everything here is DataFrame operations.  A document is known by its key and a
hash of its text; documents are ordered by key, then by that hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.sources.tables import read_table

SPACES = r"[ \t\r\x0B\f]+"


def filled_lines(text: Column) -> Column:
    """The lines of a text that hold a word: place (from 0), two hashes and number of words."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line, i: F.struct(
            i.alias("place"), F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("check"),
            F.size(F.array_remove(F.split(line, SPACES), "")).alias("words"),
        ),
    )
    return F.filter(lines, lambda line: line["words"] > 0)


def shortest_runs(lines: Column, least_words: int) -> Column:
    """For each line, how many lines from it on reach ``least_words`` words; null where the text ends before.

    As every line has a word, no more than ``least_words`` lines are looked at.
    """
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"))
    longer = lambda run, x: F.when(run["words"] >= least_words, run).otherwise(
        F.struct((run["words"] + x["words"]).alias("words"), (run["n"] + 1).alias("n"))
    )
    reached = lambda run: F.when(run["words"] >= least_words, run["n"])
    return F.transform(lines, lambda _, i: F.aggregate(F.slice(lines, i + 1, least_words), start, longer, reached))


def least_runs(lines: Column, shortest: Column) -> Column:
    """Every run of lines that has too few words without its first or without its last line.

    Each line of a longer run lies in one of these, so they are the windows of
    the text: ``mark``, the least hash of a line in the window, is its
    fingerprint.  Equal windows have equal marks, whatever stands around them.
    ``hash`` and ``check`` are 128 bits of the whole window, ``places`` its lines.
    """

    def from_line(n: Column, i: Column) -> Column:
        longest = F.greatest(n, F.coalesce(F.get(shortest, i + 1), F.size(lines) - i))
        return F.transform(F.sequence(n, longest), lambda k: F.slice(lines, i + 1, k))

    runs = F.flatten(F.filter(F.transform(shortest, lambda n, i: F.when(n.isNotNull(), from_line(n, i))), lambda x: x.isNotNull()))
    field = lambda run, name: F.transform(run, lambda x: x[name])
    return F.transform(
        runs,
        lambda run: F.struct(
            F.array_min(field(run, "hash")).alias("mark"), F.xxhash64(field(run, "hash")).alias("hash"),
            F.xxhash64(field(run, "check")).alias("check"), field(run, "place").alias("places"),
        ),
    )


def in_several(runs: DataFrame, *names: str) -> DataFrame:
    """Values of the named columns that more than one document has, each with the first of these documents."""
    document = F.struct("key", "version")
    found = runs.groupBy(*names).agg(F.min(document).alias("first"), F.max(document).alias("last"))
    return found.filter("first <> last").drop("last")


def repeated_places(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """Places of the lines to delete from each document: key, version and ``places``.

    By winnowing: windows whose mark no other document has are put aside.  The
    others are extended from the marked line both ways to the whole window, and
    a window goes where an earlier document has all of it.
    """
    lines = docs.select("key", "version", filled_lines(F.col("text")).alias("lines"))
    lines = lines.select("key", "version", "lines", shortest_runs(F.col("lines"), least_words).alias("shortest"))
    runs = lines.select("key", "version", F.explode(least_runs(F.col("lines"), F.col("shortest"))).alias("run"))
    runs = written(runs.select("key", "version", "run.*"), "line-runs")
    marked = written(runs.join(in_several(runs, "mark").select("mark"), "mark", "left_semi").drop("mark"), "marked-line-runs")
    found = marked.join(in_several(marked, "hash", "check"), ["hash", "check"]).filter(~F.struct("key", "version").eqNullSafe(F.col("first")))
    return found.groupBy("key", "version").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"))


def drop_repeated_lines(
    docs: DataFrame, least_words: int = 20, key: str = "doc_id", text: str = "text", name: str = "lines_removed"
) -> DataFrame:
    """Delete runs of lines that an earlier document already has.

    A run is deleted when it has ``least_words`` words or more and any earlier
    document has the same lines in a row, wherever and however often it stands in
    either.  Lines without words do not count and stay.  So do shorter repeats,
    such as a single heading, and repeats inside one document only.

    Returns the given columns with the new text, then the number of lines removed
    as column ``name``, which replaces a column of that name.  A null text stays
    null.  Rows equal in key and text are one document, so copies under one key do
    not delete each other.  Other columns pass through, and no rows give no rows.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[key].alias("key"), F.xxhash64(docs[text]).alias("version"))
    gone = repeated_places(rows.select("key", "version", F.col(f"row.`{text}`").alias("text")), least_words)
    gone = gone.select(F.col("key").alias("k"), F.col("version").alias("v"), "places")
    joined = rows.join(gone, rows.key.eqNullSafe(gone.k) & (rows.version == gone.v), "left")
    old = F.col(f"row.`{text}`")
    lines = F.split(old, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("places"))
    new = F.when(F.col("places").isNull(), old).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    columns = [new.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != name]
    return joined.select(*columns, F.coalesce(F.size("places"), F.lit(0)).alias(name))


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of lines that earlier documents have."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
