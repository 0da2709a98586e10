"""Streaming drift monitoring of uploaded batches.

Upload rows arrive as a stream.  Each micro-batch is first staged to a
Parquet folder keyed by its epoch (rewriting an epoch after a retry gives the
same files), so what has arrived survives restarts without in-memory state.
The earliest upload of the first trigger is the reference, and stays it.  Rows
of one upload may arrive over several triggers: each trigger reports every
upload that it brought rows of again, from all rows staged so far, and every
upload if it brought rows of the reference.  A report is written into its own
partition of the report table, so a repeated one replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators import monitoring as D
from lendwise.streaming.ingest import stream_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class BatchMonitor:
    """foreachBatch handler that keeps the reference and writes one drift report per upload.

    Staged rows are partitioned by upload id, so each step reads only the
    uploads it works on.
    """

    def __init__(self, spark: SparkSession, root: str, score_rows, report_batches):
        self.spark = spark
        self.staging = f"{root}/staging"
        self.reference = f"{root}/reference"
        self.reports = f"{root}/reports"
        # score_rows(rows) -> scored rows; report_batches(scored, ref_id) -> per-batch report rows
        self.score_rows = score_rows
        self.report_batches = report_batches

    def _read(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def reference_id(self) -> int | None:
        ref = self._read(self.reference)
        return None if ref is None else int(ref.select("batch_id").first()["batch_id"])

    def staged(self, uploads: DataFrame) -> DataFrame:
        """All rows of the given uploads that have arrived; the join prunes the staging partitions."""
        return self.spark.read.parquet(self.staging).join(uploads.select("batch_id").distinct(), "batch_id", "left_semi").drop("epoch")

    def process(self, df: DataFrame, epoch_id: int) -> None:
        if df.isEmpty():
            return
        rows = df.withColumn("epoch", F.lit(epoch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "epoch").parquet(self.staging))
        touched = df.select("batch_id").distinct()
        ref_id = self.reference_id()
        if ref_id is None:
            ref_id = D.earliest_batch(df)
        if not touched.filter(F.col("batch_id") == ref_id).isEmpty():
            self.staged(touched.filter(F.col("batch_id") == ref_id)).write.mode("overwrite").parquet(self.reference)
            touched = self.spark.read.parquet(self.staging).select("batch_id").distinct()
        others = touched.filter(F.col("batch_id") != ref_id)
        if others.isEmpty():
            return
        scored = self.score_rows(self.spark.read.parquet(self.reference).unionByName(self.staged(others)))
        report = self.report_batches(scored, ref_id)
        (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.reports))

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.reports)


def start_monitor(spark: SparkSession, source: str, schema, monitor: BatchMonitor, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(stream_path(source)).writeStream.foreachBatch(monitor.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
