"""Running per-upload, per-model summary of logged predictions.

Log rows arrive as a stream, possibly late and possibly repeated.  Each
micro-batch is staged under its epoch; the (upload, model) groups it touches
are then recomputed from everything staged for them (repeats counted once)
and written under the same epoch.  The summary table is the latest row per
group.  No row is dropped for being late, there is no unbounded in-memory
state, and replaying an epoch after a restart rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.streaming.ingest import stream_path
from lendwise.streaming.monitor import path_exists


class SummaryUpdater:
    def __init__(self, spark: SparkSession, root: str, uploads: DataFrame, summarise):
        self.spark = spark
        self.staging = f"{root}/staging"
        self.summary = f"{root}/summary"
        self.uploads = uploads
        # summarise(log_rows, uploads) -> one row per (batch_id, model_id)
        self.summarise = summarise

    def process(self, df: DataFrame, epoch_id: int) -> None:
        (df.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "epoch").parquet(self.staging))
        touched = df.select("batch_id", "model_id").distinct()
        # Uploads touched by this trigger: a short list that prunes the staging partitions.
        ids = [int(r["batch_id"]) for r in touched.select("batch_id").distinct().collect()]
        staged = self.spark.read.parquet(self.staging).filter(F.col("batch_id").isin(ids)).drop("epoch")
        rows = staged.join(touched, ["batch_id", "model_id"], "left_semi")
        uploads = self.uploads.filter(F.col("batch_id").isin(ids))
        updated = self.summarise(rows, uploads).withColumn("epoch", F.lit(epoch_id))
        updated.write.mode("overwrite").parquet(f"{self.summary}/epoch={epoch_id}")

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.summary):
            return None
        all_rows = self.spark.read.parquet(self.summary)
        w = Window.partitionBy("batch_id", "model_id").orderBy(F.col("epoch").desc())
        return all_rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "epoch")


def start_summary(spark: SparkSession, source: str, schema, updater: SummaryUpdater, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(stream_path(source)).writeStream.foreachBatch(updater.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
