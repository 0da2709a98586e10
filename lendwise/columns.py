"""Column roles of the mortgage application data.

The operators take column names as arguments; these lists are the defaults
that describe the filed application records and the tables derived from them.
"""

from __future__ import annotations

KEY = "application_id"
TARGET = "loan_approved"
OUTCOME = "action_taken"
CO_FLAG = "has_co_applicant"
ARRIVAL = "received_at"

# Outcome codes: 1 originated, 2 approved but not accepted, 3 denied.
DECIDED_CODES = (1, 2, 3)
APPROVED_CODES = (1, 2)

# The ten measures, in the order the cleaned table holds them.
MEASURES = [
    "loan_amount",
    "property_value",
    "income",
    "loan_term",
    "tract_population",
    "tract_minority_population_percent",
    "ffiec_msa_md_median_family_income",
    "tract_to_msa_income_percentage",
    "tract_owner_occupied_units",
    "tract_median_age_of_housing_units",
]

MAIN_MEASURES = ["loan_amount", "property_value", "income", "loan_term"]

# Category columns of the cleaned table, in table order.
CATEGORIES = [
    "derived_msa_md",
    "state_code",
    "county_code",
    "conforming_loan_limit",
    "loan_type",
    "loan_purpose",
    "lien_status",
    "preapproval",
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "occupancy_type",
    "applicant_credit_score_type",
    "co_applicant_credit_score_type",
    "applicant_age",
    "co_applicant_age",
]

# Output columns of the cleaned (profiling-ready) table, in order.
EDA_COLUMNS = (
    [KEY, "derived_msa_md", "state_code", "county_code", "conforming_loan_limit", OUTCOME, TARGET, CO_FLAG]
    + CATEGORIES[4:]
    + MEASURES
    + [ARRIVAL]
)

# Raw filing columns that cleaning drops as unused or as leaking the outcome,
# under their raw names (hyphens as filed).
DROPPED_RAW_COLUMNS = [
    "activity_year", "lei", "census_tract", "derived_loan_product_type", "derived_dwelling_category",
    "derived_ethnicity", "derived_race", "derived_sex", "purchaser_type", "interest_rate", "rate_spread",
    "hoepa_status", "total_loan_costs", "total_points_and_fees", "origination_charges", "discount_points",
    "lender_credits", "prepayment_penalty_term", "intro_rate_period", "negative_amortization",
    "interest_only_payment", "balloon_payment", "other_nonamortizing_features", "construction_method",
    "manufactured_home_secured_property_type", "manufactured_home_land_property_interest", "total_units",
    "multifamily_affordable_units", "debt_to_income_ratio", "applicant_ethnicity-1", "applicant_ethnicity-2",
    "applicant_ethnicity-3", "applicant_ethnicity-4", "applicant_ethnicity-5", "co-applicant_ethnicity-1",
    "co-applicant_ethnicity-2", "co-applicant_ethnicity-3", "co-applicant_ethnicity-4",
    "co-applicant_ethnicity-5", "applicant_ethnicity_observed", "co-applicant_ethnicity_observed",
    "applicant_race-1", "applicant_race-2", "applicant_race-3", "applicant_race-4", "applicant_race-5",
    "co-applicant_race-1", "co-applicant_race-2", "co-applicant_race-3", "co-applicant_race-4",
    "co-applicant_race-5", "applicant_race_observed", "co-applicant_race_observed", "applicant_sex",
    "co-applicant_sex", "applicant_sex_observed", "co-applicant_sex_observed", "applicant_age_above_62",
    "co-applicant_age_above_62", "submission_of_application", "initially_payable_to_institution", "aus-1",
    "aus-2", "aus-3", "aus-4", "aus-5", "denial_reason-1", "denial_reason-2", "denial_reason-3",
    "denial_reason-4", "tract_one_to_four_family_homes", "loan_to_value_ratio",
]

# Whole-value missing markers of the first cleaning stage.
MISSING_TOKENS_STAGE1 = ["", "NA", "N/A", "na", "n/a", "NULL", "null", "None", "none"]
# The second (model eligibility) stage also treats these as missing.
MISSING_TOKENS_STAGE2 = MISSING_TOKENS_STAGE1 + ["U", "u", "nan", "NaN"]
# conforming_loan_limit keeps 'NA' as a category in the first stage.
STAGE1_TOKEN_EXEMPT = ["conforming_loan_limit"]

# Text sentinels that mean "missing" in particular columns.
ZERO_AS_MISSING = ["ffiec_msa_md_median_family_income", "tract_to_msa_income_percentage"]
EXEMPT_SPELLINGS = ["Exempt", "exempt", "EXEMPT"]
EXEMPT_AS_MISSING = ["loan_term", "property_value"]

# Sentinel codes recoded to readable categories.
AGE_COLUMNS = ["applicant_age", "co_applicant_age"]
AGE_RECODE = {"8888": "Not_applicable", "9999": "No_co_applicant"}
EXEMPT_CODE_COLUMNS = [
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "applicant_credit_score_type",
    "co_applicant_credit_score_type",
]
EXEMPT_CODE = "1111"
NO_CO_APPLICANT_SCORE_CODE = "10"

# Eligibility rules of the model-ready table, in the order they apply.
EXCLUDED_SCORE_CODES = ["11", "12", "13", "14", "15"]
SCORE_TYPE_COLUMNS_IN_RULE_ORDER = ["co_applicant_credit_score_type", "applicant_credit_score_type"]
NOT_APPLICABLE_COLUMNS = ["co_applicant_age", "applicant_age", "loan_purpose"]
REQUIRED_PRESENT = ["conforming_loan_limit", "state_code", "county_code"]
ZERO_EXCLUDED = ["tract_median_age_of_housing_units", "tract_owner_occupied_units"]
NON_NEGATIVE_IN_RULE_ORDER = [
    "tract_median_age_of_housing_units",
    "tract_owner_occupied_units",
    "tract_to_msa_income_percentage",
    "ffiec_msa_md_median_family_income",
    "tract_minority_population_percent",
    "tract_population",
    "income",
    "property_value",
    "loan_term",
    "loan_amount",
]

# Feature stage.
LOG_FEATURES = {"loan_amount": "log_loan_amount", "property_value": "log_property_value", "income": "log_income"}
RATIO_FEATURE = "loan_to_value_ratio"
FEATURE_STAGE_DROPS = ["preapproval", "reverse_mortgage"]

# Code dictionaries that exist for cleaned columns.
DICTIONARY_COLUMNS = [
    "loan_type",
    "loan_purpose",
    "occupancy_type",
    "lien_status",
    "preapproval",
    "conforming_loan_limit",
    "reverse_mortgage",
    "open_end_line_of_credit",
    "business_or_commercial_purpose",
    "applicant_credit_score_type",
    "co_applicant_credit_score_type",
    TARGET,
    CO_FLAG,
]

# Scoring.
PROBABILITY = "predicted_probability_approved"
PREDICTED_LABEL = "predicted_label_custom_threshold"
THRESHOLD_COLUMN = "custom_threshold"
DEFAULT_THRESHOLD = 0.65

# Monitoring: the columns watched for drift, in report order.
MONITORED_NUMERIC = ["loan_amount", "property_value", "income", "loan_to_value_ratio", PROBABILITY]
MONITORED_CATEGORICAL = [TARGET, "loan_purpose", "occupancy_type", PREDICTED_LABEL]
BATCH_ID_COLUMNS = ["application_id", "batch_id", "uploaded_at"]
INT_CATEGORICAL = [CO_FLAG, TARGET]
DRIFT_THRESHOLD = 0.1
DATASET_DRIFT_SHARE = 0.5
