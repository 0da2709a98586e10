"""Import of the raw filing from the CSV files that lenders deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.operators import cleaning
from lendwise.plans.cleaning import report_cleaned
from lendwise.sources.csv_records import scan_csv_records


def import_filing(spark: SparkSession, csv_path: str | list[str], out_path: str) -> DataFrame:
    """Read the files with every field as text, clean them and write the typed table of decided applications.

    Fails when there is no file.  Prints which of the columns to drop are
    absent, and the size of the table.  ``out_path`` must be new.
    """
    raw = scan_csv_records(spark, csv_path)
    absent = cleaning.absent_columns(raw, C.DROPPED_RAW_COLUMNS)
    if absent:
        print("named drop columns absent from the input: " + ", ".join(absent))
    typed = raw.withColumns({C.KEY: F.col(C.KEY).cast("bigint"), C.ARRIVAL: F.col(C.ARRIVAL).cast("timestamp")})
    cleaning.prepare_eda(typed).write.parquet(out_path)
    table = spark.read.parquet(out_path)
    report_cleaned(table)
    return table
