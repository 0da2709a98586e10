"""Continuous cleaning of filed application records.

Records are read as a stream of Parquet files with a declared schema (every
filing field text).  Cleaning is row-local, so the stream is a stateless
projection and filter: records arriving late or twice are handled exactly as
the batch job handles them.  The file sink and the checkpoint together make
the output exactly-once across stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators.cleaning import prepare_eda


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    base = os.path.basename(path.rstrip("/"))
    if base.endswith(".parquet") and os.path.isfile(path):
        stem = base[: -len(".parquet")]
        if stem:
            return os.path.join(os.path.dirname(path), f"{stem[:-1]}[{stem[-1]}].parquet")
    return path


def raw_schema(spark: SparkSession, sample_path: str) -> T.StructType:
    """The filing schema: id and arrival time typed, every other field text."""
    fields = []
    for f in spark.read.parquet(sample_path).schema.fields:
        if f.name in ("application_id", "received_at"):
            fields.append(f)
        else:
            fields.append(T.StructField(f.name, T.StringType(), True))
    return T.StructType(fields)


def cleaned_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return prepare_eda(reader.parquet(stream_path(source)))


def start_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, schema: T.StructType,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append cleaned records to the Parquet table at ``sink``; resumable from ``checkpoint``."""
    writer = (
        cleaned_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, schema: T.StructType | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return the cleaned table."""
    schema = schema or raw_schema(spark, source if os.path.isfile(source) else spark.read.parquet(source).inputFiles()[0])
    q = start_ingest(spark, source, sink, checkpoint, schema, True, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.schema(prepare_eda_schema(spark, schema)).parquet(sink)


def prepare_eda_schema(spark: SparkSession, schema: T.StructType) -> T.StructType:
    return prepare_eda(spark.createDataFrame([], schema)).schema
