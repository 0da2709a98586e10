"""Uploads that resend or exchange data are set aside."""

from __future__ import annotations

from math import log1p

from lendwise.plans import areas, uploads
from lendwise.session import scratch_path

NAMES = (
    "application_id long, batch_id long, uploaded_at int, loan_amount double, property_value double, income double, "
    "log_loan_amount double, log_property_value double, log_income double, loan_to_value_ratio double"
)


def row(application: int, batch: int, exchanged: bool = False) -> tuple:
    """An application made up for this test, its amounts exchanged after the derived columns were set."""
    amount, value, income = 100.0 + application, 200.0 + application, None if application % 5 == 0 else 50.0
    derived = (log1p(amount), log1p(value), None if income is None else log1p(income), amount / value * 100)
    return (application, batch, batch // 2, *((value, amount) if exchanged else (amount, value)), income, *derived)


def test_uploads_set_aside(spark):
    rows = [row(i, 1) for i in range(10)] + [row(i, 2) for i in range(5, 20)] + [row(0, 2)]
    rows += [row(i, 3) for i in range(5, 10)] * 2  # upload 1 and 2 hold all of them
    rows += [row(i, 4, exchanged=i % 3 > 0) for i in range(30, 42)] + [row(i, 5, exchanged=i % 2 > 0) for i in range(50, 60)]
    batches, folder = spark.createDataFrame(rows, NAMES), scratch_path(spark, "uploads-test")
    want = {
        1: (10, 10, 0, None, 0, 0, "accepted"),
        2: (16, 16, 6, 1, 0, 0, "accepted"),
        3: (10, 5, 5, 1, 0, 0, "copy"),
        4: (12, 12, 0, None, 8, 8, "exchanged"),
        5: (10, 10, 0, None, 5, 5, "accepted"),
    }
    assert {r[0]: tuple(r)[1:] for r in uploads.set_aside(batches, folder).collect()} == want
    accepted, aside = (spark.read.parquet(f"{folder}/{x}") for x in ("accepted", "set_aside"))
    assert accepted.columns == batches.columns and accepted.count() == 36
    assert {tuple(r) for r in aside.select("batch_id", "verdict").collect()} == {(3, "copy"), (4, "exchanged")} and aside.count() == 22
    early = {r[0]: tuple(r)[1:] for r in uploads.check_uploads(batches.filter("batch_id <= 3")).collect()}
    assert early == {i: want[i] for i in (1, 2, 3)}
    assert uploads.check_uploads(batches.limit(0)).count() == 0


def test_peers_in_an_area(spark):
    sizes = {"a": 1, "b": 2, "c": 4, "d": 5, "e": 5, "f": 11}
    lenders = spark.createDataFrame([("x", k, n, n // 2) for k, n in sizes.items()], "area string, lei string, applications long, minority_applications long")
    for r in areas.with_peers(lenders).collect():
        near = [n for k, n in sizes.items() if k != r.lei and r.applications <= 2 * n and n <= 2 * r.applications]
        assert (r.peers, r.peer_minority, r.peer_applications) == (len(near), sum(n // 2 for n in near), sum(near))
