"""Round trips through the CSV and JSON edges."""

from __future__ import annotations

import tempfile
from lendwise.sources.reports import read_report_json, sink_report_json
from lendwise.plans.monitoring import REPORT_SCHEMA


def test_report_json_round_trip(spark):
    rows = [("loan_amount", "numerical", 0.75, True), ("loan_purpose", "categorical", None, False), ("__dataset__", "dataset", 0.2, False)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    path = tempfile.mkdtemp(prefix="json-test-") + "/r"
    sink_report_json(df, path)
    assert sorted(read_report_json(spark, path, REPORT_SCHEMA).collect(), key=str) == sorted(df.collect(), key=str)
