"""Readers and writers: Parquet tables, header CSV, JSON reports, models."""

from lendwise.sources.tables import read_table, table_path
from lendwise.sources.reports import sink_report_json, read_report_json

__all__ = [
    "read_table",
    "table_path",
    "sink_report_json",
    "read_report_json",
]
