"""CSV files with line breaks in quoted fields, cut into splits of any size."""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from lendwise.plans.filing import import_filing
from lendwise.sources.csv_records import scan_csv_records

FIELDS = ["", "plain", "0012", " NA ", "a,b", 'say "hi"', "two\nlines", '"\n"', "\n\n,\n", "x" * 300, "é\r\nü", '""', "last"]


def write(path, names, rows, end="\n") -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(names)
        out.writerows(rows)


@pytest.mark.parametrize("split_bytes", ["7", "64", "1000", "128m"])
def test_any_split_gives_the_same_records(spark, tmp_path, split_bytes):
    rng = random.Random(4)
    rows = [[str(i), rng.choice(FIELDS), rng.choice(FIELDS)] for i in range({"7": 12, "64": 60}.get(split_bytes, 1500))]
    half = len(rows) // 2
    write(tmp_path / "a.csv", ["id", "one-1", "two"], rows[:half])
    write(tmp_path / "b.csv", ["two", "id", "one-1"], [[r[2], r[0], r[1]] for r in rows[half:]], "\r\n")
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = [spark.conf.get(n) for n in names]
    try:
        for n in names:
            spark.conf.set(n, split_bytes)
        table = scan_csv_records(spark, str(tmp_path)).select("id", "one-1", "two")
        found = Counter(map(tuple, table.collect()))
    finally:
        for n, v in zip(names, old):
            spark.conf.set(n, v)
    assert found == Counter(map(tuple, rows))


def test_one_big_file_is_read_by_many_tasks(spark, tmp_path):
    write(tmp_path / "a.csv", ["id", "text"], [[str(i), "some\ntext"] for i in range(5_000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        table = scan_csv_records(spark, str(tmp_path / "a.csv"))
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 8
        assert table.count() == 5_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_no_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        scan_csv_records(spark, str(tmp_path / "none.csv"))
    with pytest.raises(FileNotFoundError):
        scan_csv_records(spark, str(tmp_path))


def test_a_file_added_later_is_read(spark, tmp_path, capsys):
    # Two made-up filings with the columns in different orders.
    folder = tmp_path / "filing"
    folder.mkdir()
    write(folder / "a.csv", ["application_id", "action_taken", "state_code", "received_at"], [["1", "1", "AZ", "2024-01-02T03:04:05.000006Z"], ["2", "6", "AZ", ""]])
    assert import_filing(spark, str(folder), str(tmp_path / "one")).count() == 1
    assert "activity_year" in capsys.readouterr().out
    write(folder / "b.csv", ["state_code", "application_id", "received_at", "action_taken"], [["01", "3", "2024-01-02T03:04:05.000006Z", " 3 "]])
    found = {r["application_id"]: r for r in import_filing(spark, str(folder), str(tmp_path / "two")).collect()}
    assert sorted(found) == [1, 3] and found[3]["state_code"] == "01" and found[3]["loan_approved"] == 0
    assert found[1]["received_at"] == found[3]["received_at"] and found[1]["received_at"].microsecond == 6
