"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.  All stages but
the last return documents with the columns they were given.

A null or empty text is not toxic, repeats nothing and holds no benchmark
passage, so it stays and is packed as an end token.  Repeated rows are scored
alike and pass through together.  Extra columns pass through, whatever their
names, and no documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.contamination import find_contamination
from lendwise.llm.line_dedup import drop_repeated_lines
from lendwise.llm.near_duplicates import near_duplicates
from lendwise.llm.packing import pack_documents
from lendwise.llm.storage import written
from lendwise.llm.tokens import tokenizer_path
from lendwise.llm.toxicity import fit_toxicity, held_out
from lendwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7; the model is fitted on the labelled ones that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    scored = fit_toxicity(docs, labels.filter(~held_out())).score(docs, name="toxicity score")
    return scored.filter(F.col("toxicity score") < 0.7).drop("toxicity score")


def drop_line_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of lines that earlier ones have; one that has no other text goes."""
    cleaned = drop_repeated_lines(docs, name="lines gone")
    left = cleaned.filter((F.col("lines gone") == 0) | F.col("text").rlike(r"[^ \t\r\n\x0B\f]"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines gone") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 0.8 or more, now or before lines were removed.

    A near copy that lost its repeated lines resembles nothing any more, so
    shortened documents are compared by their first text as well.
    """
    first = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").alias("first"))
    now = docs.select("doc_id", F.xxhash64("text").alias("now"))
    shortened = now.join(first, "doc_id").filter(F.xxhash64("first") != F.col("now")).select("doc_id", F.col("first").alias("text"))
    texts = docs.select("doc_id", "text").union(written(shortened, "first-texts"))
    copies = near_duplicates(texts, percent=80).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, or only as a small part of their text."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), with_row=True)
    return found.filter(~F.col("contaminated")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_line_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
