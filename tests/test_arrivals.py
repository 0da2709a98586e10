"""Late filings against SQL and a hand-made case."""

from __future__ import annotations

from datetime import datetime

from lendwise.plans import arrivals
from tests.helpers import assert_same_rows


def test_late_filings_equal_sql(spark, sf001, duck):
    duck.execute(f"CREATE OR REPLACE VIEW delivery_log AS SELECT * FROM read_parquet('{sf001}/delivery_log.parquet')")
    assert_same_rows(arrivals.late_filing_report_query(spark, sf001), duck.execute(arrivals.LATE_FILING_REPORT_SQL))


def test_equal_loads_do_not_make_each_other_late(spark):
    at = lambda hour, minute=0: datetime(2024, 5, 1, hour, minute)
    records = spark.createDataFrame([(1, "a", at(3)), (2, "a", at(2)), (3, "a", at(1, 30))], "application_id int, lei string, received_at timestamp")
    loads = spark.createDataFrame([(1, at(4)), (2, at(4)), (3, at(5)), (9, at(5))], "application_id int, landed_at timestamp")
    assert [tuple(r) for r in arrivals.late_filing_report(loads, records).collect()] == [("a", 3, 1, 1 / 3, 5400.0, 5400.0)]
