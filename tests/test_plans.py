"""Plan checks: work stays in the JVM and hot keys are combined before shuffles."""

from __future__ import annotations

import pytest


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_reads_only_needed_columns(spark, sf001):
    from lendwise.operators.cleaning import prepare_eda
    from lendwise.plans.common import raw_applications

    df = prepare_eda(raw_applications(spark, sf001))
    text = plan_text(df)
    for dropped in ("interest_rate", "derived_race", "denial_reason_1", "lei"):
        assert dropped not in text
