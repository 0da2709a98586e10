"""Feature importance and the replay of monthly retraining."""

from __future__ import annotations

import pytest
from lendwise.operators.features import add_feature_columns
from lendwise.plans import fairness


def test_expected_approvals_add_up(spark):
    # Made-up applications: one lender treats groups alike within each purpose, the other does not.
    rows = [(i, lei, "1" if (i // 4) % 3 and (lei == "A" or i % 4) else "3", str(i % 2), None, f"race {i % 4}", "x" if i % 5 else None)
            for i, lei in enumerate("AB" * 120)]
    names = "application_id long, lei string, action_taken string, loan_purpose string, debt_to_income_ratio string, derived_race string, derived_sex string"
    table = spark.createDataFrame(rows + rows[:9], names)
    found = [r for r in fairness.fair_lending_report(table).collect() if r["attribute"] == "derived_race"]
    for lender in "AB":
        own = [r for r in found if r["lei"] == lender]
        assert sum(r["decided"] for r in own) == 120
        assert sum(r["approved"] for r in own) == pytest.approx(sum(r["expected"] for r in own))
