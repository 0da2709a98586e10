"""Edge rows of the cleaning rules, each built here as raw filed text."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

from lendwise.operators import cleaning, features
from lendwise.plans.common import FEATURE_COLUMNS_ORDER

RAW_FIELDS = [
    "application_id", "action_taken", "loan_amount", "property_value", "income", "loan_term", "tract_population",
    "tract_minority_population_percent", "ffiec_msa_md_median_family_income", "tract_to_msa_income_percentage",
    "tract_owner_occupied_units", "tract_median_age_of_housing_units", "derived_msa_md", "state_code", "county_code",
    "conforming_loan_limit", "loan_type", "loan_purpose", "lien_status", "preapproval", "reverse_mortgage",
    "open-end_line_of_credit", "business_or_commercial_purpose", "occupancy_type", "applicant_credit_score_type",
    "co-applicant_credit_score_type", "applicant_age", "co-applicant_age", "interest_rate", "received_at",
]

# A made-up, valid filing; each test changes one or two fields of it.
BASE = {
    "action_taken": "1", "loan_amount": "205000", "property_value": "255000", "income": "90", "loan_term": "360",
    "tract_population": "4000", "tract_minority_population_percent": "20", "ffiec_msa_md_median_family_income": "80000",
    "tract_to_msa_income_percentage": "110", "tract_owner_occupied_units": "900", "tract_median_age_of_housing_units": "30",
    "derived_msa_md": "10020", "state_code": "AZ", "county_code": "04013", "conforming_loan_limit": "C", "loan_type": "1",
    "loan_purpose": "1", "lien_status": "1", "preapproval": "2", "reverse_mortgage": "2", "open-end_line_of_credit": "2",
    "business_or_commercial_purpose": "2", "occupancy_type": "1", "applicant_credit_score_type": "1",
    "co-applicant_credit_score_type": "2", "applicant_age": "35-44", "co-applicant_age": "35-44", "interest_rate": "6.5",
}


def raw_frame(spark, variants):
    schema = T.StructType(
        [T.StructField("application_id", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in RAW_FIELDS[1:-1]]
        + [T.StructField("received_at", T.TimestampType())]
    )
    ts = datetime.datetime(2024, 5, 1, 12, 0, 0)
    rows = []
    for i, change in enumerate(variants):
        rec = dict(BASE, **change)
        rows.append(tuple([i + 1] + [rec[n] for n in RAW_FIELDS[1:-1]] + [ts]))
    return spark.createDataFrame(rows, schema)


def cleaned(spark, variants):
    return {r["application_id"]: r for r in cleaning.prepare_eda(raw_frame(spark, variants)).collect()}


def test_outcome_codes_and_label(spark):
    out = cleaned(spark, [{"action_taken": " 2 "}, {"action_taken": "1.0"}, {"action_taken": "3"},
                          {"action_taken": "4"}, {"action_taken": "x"}, {"action_taken": ""}, {"action_taken": "\t1"}])
    assert sorted(out) == [1, 2, 3, 7]
    assert [out[i]["loan_approved"] for i in (1, 2, 3, 7)] == [1, 1, 0, 1]
    assert out[1]["action_taken"] == 2


def test_co_applicant_flag_and_recodes(spark):
    out = cleaned(spark, [
        {"co-applicant_age": "9999"},
        {"co-applicant_credit_score_type": "10"},
        {"co-applicant_age": "", "co-applicant_credit_score_type": ""},
        {"applicant_age": "8888"},
        {"applicant_age": "n/a"},
        {"applicant_credit_score_type": "1111"},
        {"co-applicant_age": " 9999"},
    ])
    assert out[1]["has_co_applicant"] == 0 and out[1]["co_applicant_age"] == "No_co_applicant"
    assert out[2]["has_co_applicant"] == 0 and out[2]["co_applicant_credit_score_type"] == "No_co_applicant"
    assert out[3]["has_co_applicant"] == 1 and out[3]["co_applicant_age"] is None
    assert out[4]["applicant_age"] == "Not_applicable"
    assert out[5]["applicant_age"] is None
    assert out[6]["applicant_credit_score_type"] == "Exempt"
    assert out[7]["has_co_applicant"] == 0


def test_sentinels_and_numbers(spark):
    out = cleaned(spark, [
        {"tract_to_msa_income_percentage": "0"}, {"tract_to_msa_income_percentage": "0.0"},
        {"income": "0"}, {"income": "8888"}, {"income": "-1"}, {"income": "nan"}, {"income": "1d"},
        {"loan_term": "Exempt"}, {"loan_term": "360 months"}, {"property_value": "EXEMPT"},
        {"conforming_loan_limit": "NA"}, {"county_code": "01001"}, {"state_code": "NA"},
    ])
    assert out[1]["tract_to_msa_income_percentage"] is None
    assert out[2]["tract_to_msa_income_percentage"] == 0.0
    assert out[3]["income"] == 0.0 and out[4]["income"] == 8888.0 and out[5]["income"] == -1.0
    assert out[6]["income"] is None and out[7]["income"] is None
    assert out[8]["loan_term"] is None and out[9]["loan_term"] is None and out[10]["property_value"] is None
    assert out[11]["conforming_loan_limit"] == "NA"
    assert out[12]["county_code"] == "01001"
    assert out[13]["state_code"] is None


def test_eligibility_rules(spark):
    variants = [
        {},  # eligible
        {"applicant_credit_score_type": "11"},
        {"co-applicant_credit_score_type": "12"},
        {"applicant_age": "8888"},
        {"applicant_age": "9999"},
        {"applicant_age": "n/a"},
        {"conforming_loan_limit": "NA"},
        {"conforming_loan_limit": "U"},
        {"tract_median_age_of_housing_units": "0"},
        {"tract_to_msa_income_percentage": "0"},
        {"tract_to_msa_income_percentage": "0.0"},
        {"income": "-1"},
        {"income": "0"},
        {"loan_purpose": "5"},
        {"applicant_credit_score_type": "1111"},
    ]
    eda = cleaning.prepare_eda(raw_frame(spark, variants))
    kept = {r["application_id"] for r in cleaning.prepare_model_clean(eda).collect()}
    assert kept == {1, 5, 6, 11, 13, 14, 15}
    funnel = cleaning.rejection_funnel(eda).collect()
    assert len(funnel) == 18
    assert sum(r["removed"] for r in funnel) == len(variants) - len(kept)
    assert funnel[-1]["remaining"] == len(kept)


def test_ratio_feature(spark):
    variants = [
        {"loan_amount": "80", "property_value": "100"},
        {"loan_amount": "500", "property_value": "100"},
        {"loan_amount": "5", "property_value": "0"},
        {"loan_amount": "0", "property_value": "0"},
    ]
    eda = cleaning.prepare_eda(raw_frame(spark, variants))
    feats = features.add_feature_columns(cleaning.prepare_model_clean(eda))
    got = {r["application_id"]: r["loan_to_value_ratio"] for r in feats.collect()}
    assert got == {1: 80.0, 2: 200.0, 3: 200.0, 4: None}
    assert "preapproval" not in feats.columns and "reverse_mortgage" not in feats.columns
    assert set(FEATURE_COLUMNS_ORDER) - {"split"} == set(feats.columns)


def test_single_step_operators_compose_to_the_cleaning_job(spark):
    from pyspark.sql import functions as F

    from lendwise import columns as C

    variants = [{}, {"action_taken": " 3 "}, {"applicant_age": "8888"}, {"loan_term": "exempt"},
                {"ffiec_msa_md_median_family_income": "0"}, {"co-applicant_credit_score_type": "1111"},
                {"action_taken": "5"}, {"state_code": "NA"}]
    raw = cleaning.snake_case_columns(raw_frame(spark, variants))
    step = cleaning.trim_strings(raw)
    step = cleaning.derive_label(cleaning.keep_decided(step))
    step = step.withColumn(C.CO_FLAG, cleaning.co_applicant_flag_expr(F.col("co_applicant_age"), F.col("co_applicant_credit_score_type")))
    step = cleaning.drop_columns(step)
    step = cleaning.null_tokens(step, C.MISSING_TOKENS_STAGE1, skip=C.STAGE1_TOKEN_EXEMPT)
    step = cleaning.sentinel_to_null(step)
    step = cleaning.recode_sentinels(step)
    step = cleaning.enforce_types(step.withColumn(C.OUTCOME, cleaning.action_code(F.col(C.OUTCOME))))
    fused = cleaning.prepare_eda(raw_frame(spark, variants))
    assert sorted(step.select(*fused.columns).collect()) == sorted(fused.collect())
