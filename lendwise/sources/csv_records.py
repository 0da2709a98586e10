"""Header CSV whose quoted fields may hold line breaks, read in parallel inside large files.

A file is cut into splits anywhere, so a task cannot tell by itself whether its
first line starts a record or continues a quoted field.  Inner quotes are
doubled, so a line starts a record exactly if the number of quotes before it is
even.  One pass counts the quotes of every split, a second one puts the lines
of each split together, and only records that reach over the end of a split
are joined from their parts.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.session import materialize

HEADER, WHOLE, BEGUN, CONTINUED = range(4)
RECORD = "file string, start bigint, kind int, record string"


def text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of all files, each with its file and the byte where its split starts."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def describe_splits(lines: DataFrame) -> DataFrame:
    """For each split: its first line, and whether it begins inside a quoted field."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    splits = lines.withColumn("line", F.monotonically_increasing_id()).groupBy("file", "start").agg(
        F.sum(quotes).alias("quotes"), F.min_by("value", "line").alias("first")
    )
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select("file", "start", "first", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))


def put_together(lines: DataFrame, inside_quotes: set[tuple[str, int]]) -> DataFrame:
    """The records of each split as text.  ``kind`` tells headers, whole records, and parts of records cut by the split's end."""
    opened = lines.sparkSession.sparkContext.broadcast(inside_quotes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, inside, held, kind = ("", 0), False, [], WHOLE

        def rows(kinds: list[int], records: pa.Array | list[str]) -> pa.RecordBatch:
            where = [pa.array([x] * len(records), t) for x, t in zip(split, (pa.string(), pa.int64()))]
            return pa.RecordBatch.from_arrays([*where, pa.array(kinds, pa.int32()), pa.array(records, pa.string())], names=["file", "start", "kind", "record"])

        def cut() -> Iterator[pa.RecordBatch]:
            if held:
                yield rows([CONTINUED if kind == CONTINUED else BEGUN], ["\n".join(held)])

        for batch in batches:
            files, starts, n = batch.column(0), batch.column(1), len(batch)
            other = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1]))
            edges = [0, *(np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1).tolist(), n] if n else []
            for a, b in zip(edges, edges[1:]):
                here = (files[a].as_py(), starts[a].as_py())
                if here != split:
                    yield from cut()
                    split, held, inside = here, [], here in opened.value
                    kind = CONTINUED if inside else HEADER if here[1] == 0 else WHOLE
                lines = batch.column(2).slice(a, b - a)
                odd = pc.count_substring(lines, '"').to_numpy() % 2
                if not inside and kind == WHOLE and not odd.any():
                    yield rows([WHOLE] * len(lines), lines)
                    continue
                kinds, records = [], []
                for line, turns in zip(lines.to_pylist(), odd):
                    held.append(line)
                    inside ^= bool(turns)
                    if not inside:
                        kinds.append(kind)
                        records.append("\n".join(held))
                        held, kind = [], WHOLE
                yield rows(kinds, records)
        yield from cut()

    return lines.mapInArrow(run, RECORD)


def join_parts(records: DataFrame) -> DataFrame:
    """Put the records that were cut by the end of a split together again."""
    parts = records.filter(F.col("kind").isin(BEGUN, CONTINUED))
    in_turn = Window.partitionBy("file").orderBy("start", F.col("kind").desc())
    numbered = parts.withColumn("n", F.sum((F.col("kind") == BEGUN).cast("int")).over(in_turn))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "record"))), lambda p: p["record"]), "\n")
    joined = numbered.groupBy("file", "n").agg(text.alias("record")).select("file", "record")
    return records.filter(F.col("kind") == WHOLE).select("file", "record").union(joined)


def scan_csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read header CSV files with every field as text; an empty field is an empty text.

    Files may have their columns in different orders, and a column that some
    lack is empty there.  Inner quotes are doubled; lines end in a line feed,
    with or without a carriage return.  It is an error if there is no file.
    """
    lines = text_lines(spark, path)
    splits = materialize(describe_splits(lines), "csv-splits")
    # At most one entry for each split of the input, and mostly none.
    inside = {(r["file"], r["start"]) for r in splits.filter("inside").select("file", "start").collect()}
    files = splits.filter("start = 0").select("file", "first")
    headers = [r["first"] for r in files.select("first").distinct().collect()]
    if not headers:
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    rows = join_parts(materialize(put_together(lines, inside), "csv-records"))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}
    text = F.regexp_replace("record", r"\r$", "")
    tables = []
    for header in headers:
        names = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]))
        own = rows if len(headers) == 1 else rows.join(files.filter(F.col("first") == header), "file")
        fields = own.filter(text != "").select(F.from_csv(text, ", ".join(f"c{i} string" for i in range(len(names))), options).alias("f"))
        tables.append(fields.select(*[F.col(f"f.c{i}").alias(n) for i, n in enumerate(names)]))
    table = tables[0]
    for other in tables[1:]:
        table = table.unionByName(other, allowMissingColumns=True)
    return table.fillna("")
