"""Standardising raw filed records and model-eligibility rules.

Raw records arrive as text, exactly as filed.  Cleaning is row-local: every
step is a projection or a filter, so Catalyst fuses the whole chain into one
narrow, whole-stage-generated stage with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import columns as C
from lendwise.functions.text import null_if_in, plain_number, strip_ws

log = logging.getLogger(__name__)


def standard_name(name: str) -> str:
    """Strip, lower-case, and turn '-' and ' ' into '_'."""
    return name.strip().lower().replace("-", "_").replace(" ", "_")


def snake_case_columns(df: DataFrame) -> DataFrame:
    names = [standard_name(n) for n in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"standardised column names collide: {sorted(dupes)}")
    return df.toDF(*names)


def trim_strings(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing white space (tabs and Unicode spaces too) from text columns."""
    text = set(cols) if cols is not None else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[strip_ws(F.col(n)).alias(n) if n in text else F.col(n) for n in df.columns])


def null_tokens(df: DataFrame, tokens: Sequence[str], skip: Iterable[str] = ()) -> DataFrame:
    """Whole-value, case-sensitive missing markers become NULL in text columns."""
    skip = set(skip)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)} - skip
    return df.select(*[null_if_in(F.col(n), tokens).alias(n) if n in text else F.col(n) for n in df.columns])


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse text as double where it is a plain decimal number, else NULL."""
    cols = set(cols)
    return df.select(*[plain_number(F.col(n)).alias(n) if n in cols else F.col(n) for n in df.columns])


def absent_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Names (compared after standardising) that the frame does not have."""
    have = {standard_name(n) for n in df.columns}
    return [n for n in names if standard_name(n) not in have]


def action_code(c: Column) -> Column:
    """The outcome code as a number, or NULL when it is not a plain number."""
    return plain_number(strip_ws(c))


def co_applicant_flag_expr(age: Column | None, score_type: Column | None) -> Column:
    """0 when the co-applicant age says 9999 or the score type says 10, else 1.

    Missing values, or missing columns, give 1.
    """
    no_co = F.lit(False)
    if age is not None:
        no_co = no_co | F.coalesce(age == F.lit("9999"), F.lit(False))
    if score_type is not None:
        no_co = no_co | F.coalesce(score_type == F.lit(C.NO_CO_APPLICANT_SCORE_CODE), F.lit(False))
    return F.when(no_co, F.lit(0)).otherwise(F.lit(1)).cast("int")


def keep_decided(df: DataFrame, codes: Sequence[int] = C.DECIDED_CODES, col: str = C.OUTCOME) -> DataFrame:
    """Keep rows whose outcome code is a plain number among ``codes`` ('1.0' counts)."""
    return df.filter(action_code(F.col(col)).isin(*[float(x) for x in codes]))


def derive_label(df: DataFrame, positive: Sequence[int] = C.APPROVED_CODES, col: str = C.OUTCOME) -> DataFrame:
    """``loan_approved`` is 1 for the positive outcome codes, else 0."""
    return df.withColumn(C.TARGET, F.when(action_code(F.col(col)).isin(*[float(x) for x in positive]), 1).otherwise(0).cast("int"))


def drop_columns(df: DataFrame, cols: Iterable[str] = C.DROPPED_RAW_COLUMNS) -> DataFrame:
    """Drop the named raw columns (compared after standardising names); absent names are ignored."""
    wanted = {standard_name(c) for c in cols}
    return df.select(*[c for c in df.columns if standard_name(c) not in wanted])


def sentinel_to_null(df: DataFrame, rules: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Column-specific text sentinels become NULL (text '0' in two income columns, Exempt spellings)."""
    if rules is None:
        rules = {c: ["0"] for c in C.ZERO_AS_MISSING}
        for c in C.EXEMPT_AS_MISSING:
            rules[c] = list(rules.get(c, [])) + C.EXEMPT_SPELLINGS
    return df.select(*[null_if_in(F.col(n), rules[n]).alias(n) if n in rules else F.col(n) for n in df.columns])


def recode_sentinels(df: DataFrame) -> DataFrame:
    """Sentinel codes become readable categories (ages, exempt flags, no co-applicant)."""
    def recode(n: str) -> Column:
        c = F.col(n)
        out = None
        pairs: list[tuple[str, str]] = []
        if n in C.AGE_COLUMNS:
            pairs += list(C.AGE_RECODE.items())
        if n in C.EXEMPT_CODE_COLUMNS:
            pairs.append((C.EXEMPT_CODE, "Exempt"))
        if n == "co_applicant_credit_score_type":
            pairs.append((C.NO_CO_APPLICANT_SCORE_CODE, "No_co_applicant"))
        for code, label in pairs:
            out = out.when(c == code, F.lit(label)) if out is not None else F.when(c == code, F.lit(label))
        return out.otherwise(c) if out is not None else c

    return df.select(*[recode(n).alias(n) for n in df.columns])


def enforce_types(df: DataFrame, measures: Sequence[str] = C.MEASURES) -> DataFrame:
    """Label and outcome as int, measures as double, other codes as text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in (C.TARGET, C.OUTCOME, C.CO_FLAG):
            out.append(c.cast("int").alias(f.name))
        elif f.name in measures:
            out.append((plain_number(c) if isinstance(f.dataType, T.StringType) else c.cast("double")).alias(f.name))
        elif f.name in (C.KEY, C.ARRIVAL):
            out.append(c)
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def prepare_eda(raw: DataFrame) -> DataFrame:
    """Clean raw filed records into a typed, labelled table of decided applications.

    In order: trim white space from all text; keep outcome codes 1, 2, 3 and
    label 1 and 2 as approved; standardise names and keep the profiling
    columns; flag co-applicants; turn missing-value words into NULL (except in
    ``conforming_loan_limit``); turn column-specific sentinels into NULL;
    recode sentinel codes into readable categories; parse the measures as
    plain decimal numbers.  Repeated records stay.

    The steps are the operators above, fused: each step is its own
    projection over the previous one.  Catalyst still runs them in one stage,
    but does not inline a column's expression into every place that reads
    it, which keeps the generated code small.
    """
    df = snake_case_columns(raw)
    if C.OUTCOME not in df.columns:
        raise ValueError(f"raw records lack the required column {C.OUTCOME!r}")
    present = set(df.columns)
    keep = [n for n in C.EDA_COLUMNS if n in present and n not in (C.TARGET, C.CO_FLAG)]
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    # 1) trim, and keep only what later steps read
    trimmed = df.select(*[strip_ws(F.col(n)).alias(n) if n in text_cols else F.col(n) for n in keep])
    # 2) decided outcomes and the label
    with_code = trimmed.withColumn(C.OUTCOME, plain_number(F.col(C.OUTCOME)))
    decided = with_code.filter(F.col(C.OUTCOME).isin(*[float(x) for x in C.DECIDED_CODES]))
    labelled = decided.withColumns(
        {
            C.TARGET: F.when(F.col(C.OUTCOME).isin(*[float(x) for x in C.APPROVED_CODES]), 1).otherwise(0).cast("int"),
            C.CO_FLAG: co_applicant_flag_expr(
                F.col("co_applicant_age") if "co_applicant_age" in present else None,
                F.col("co_applicant_credit_score_type") if "co_applicant_credit_score_type" in present else None,
            ),
            C.OUTCOME: F.col(C.OUTCOME).cast("int"),
        }
    )
    # 5, 6, 7) missing-value words, column-specific sentinels and sentinel
    # codes, as one CASE per column so each value is read once.
    def settle(n: str) -> Column:
        c = F.col(n)
        tokens = [] if n in C.STAGE1_TOKEN_EXEMPT else list(C.MISSING_TOKENS_STAGE1)
        if n in C.ZERO_AS_MISSING:
            tokens += ["0"]
        if n in C.EXEMPT_AS_MISSING:
            tokens += C.EXEMPT_SPELLINGS
        recodes: list[tuple[str, str]] = []
        if n in C.AGE_COLUMNS:
            recodes += list(C.AGE_RECODE.items())
        if n in C.EXEMPT_CODE_COLUMNS:
            recodes.append((C.EXEMPT_CODE, "Exempt"))
        if n == "co_applicant_credit_score_type":
            recodes.append((C.NO_CO_APPLICANT_SCORE_CODE, "No_co_applicant"))
        if not tokens and not recodes:
            return c
        out = F.when(c.isin(*tokens), F.lit(None).cast("string")) if tokens else None
        for code, label in recodes:
            out = (out.when(c == code, F.lit(label))) if out is not None else F.when(c == code, F.lit(label))
        return out.otherwise(c)

    texts = [n for n in keep if n in text_cols and n != C.OUTCOME]
    recoded = labelled.select(*[settle(n).alias(n) if n in texts else F.col(n) for n in labelled.columns])
    # 8) measures as plain decimal numbers
    typed = recoded.select(*[plain_number(F.col(n)).alias(n) if n in C.MEASURES else F.col(n) for n in recoded.columns])
    return typed.select(*[n for n in C.EDA_COLUMNS if n in typed.columns])


# ---------------------------------------------------------------- eligibility


@dataclass(frozen=True)
class Rule:
    step: int
    name: str
    fails: Column


def eligibility_rules() -> list[Rule]:
    """The 18 model-eligibility rules, in the order they apply.

    Each ``fails`` expression is null-safe: it is true exactly when the rule
    removes the row.
    """
    rules: list[Rule] = []
    step = 1
    for c in C.SCORE_TYPE_COLUMNS_IN_RULE_ORDER:
        rules.append(Rule(step, f"{c} in 11-15", F.coalesce(F.col(c).isin(*C.EXCLUDED_SCORE_CODES), F.lit(False))))
        step += 1
    for c in C.NOT_APPLICABLE_COLUMNS:
        rules.append(Rule(step, f"{c} is Not_applicable", F.col(c).eqNullSafe("Not_applicable")))
        step += 1
    any_missing = F.lit(False)
    for c in C.REQUIRED_PRESENT:
        any_missing = any_missing | F.col(c).isNull()
    rules.append(Rule(step, "conforming_loan_limit, state_code or county_code missing", any_missing))
    step += 1
    for c in C.ZERO_EXCLUDED:
        rules.append(Rule(step, f"{c} is zero", F.col(c).eqNullSafe(0.0)))
        step += 1
    for c in C.NON_NEGATIVE_IN_RULE_ORDER:
        rules.append(Rule(step, f"{c} missing or negative", F.col(c).isNull() | (F.col(c) < 0)))
        step += 1
    return rules


REQUIRED_FOR_MODELLING = sorted(
    set(C.SCORE_TYPE_COLUMNS_IN_RULE_ORDER + C.NOT_APPLICABLE_COLUMNS + C.REQUIRED_PRESENT + C.ZERO_EXCLUDED + C.NON_NEGATIVE_IN_RULE_ORDER)
)


def stage2_normalise(eda: DataFrame) -> DataFrame:
    """Drop the outcome code, trim text again and apply the wider missing-value words."""
    missing = [c for c in REQUIRED_FOR_MODELLING if c not in eda.columns]
    if missing:
        raise ValueError(f"cleaned table lacks required columns: {missing}")
    df = eda.drop(C.OUTCOME)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    trimmed = df.select(*[strip_ws(F.col(n)).alias(n) if n in text else F.col(n) for n in df.columns])
    return trimmed.select(
        *[null_if_in(F.col(n), C.MISSING_TOKENS_STAGE2).alias(n) if n in text else F.col(n) for n in df.columns]
    )


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """The step of the first rule a row fails, NULL when it passes them all."""
    return F.coalesce(*[F.when(r.fails, F.lit(r.step)) for r in rules])


def prepare_model_clean(eda: DataFrame) -> DataFrame:
    """Rows of the cleaned table that are eligible for modelling, without the outcome code.

    One conjunctive filter on a projection: no shuffle.
    """
    df = stage2_normalise(eda)
    flagged = df.withColumn("_failed", first_failed_rule(eligibility_rules()))
    return flagged.filter(F.col("_failed").isNull()).drop("_failed")


def rejection_funnel(eda: DataFrame) -> DataFrame:
    """Rows removed by each eligibility rule among rows that passed all earlier ones.

    One grouped count over the first failed rule (partial aggregation keeps
    the shuffle to one row per rule per task), then a running total over the
    18-row result.
    """
    spark = eda.sparkSession
    rules = eligibility_rules()
    df = stage2_normalise(eda)
    # Step 0 collects the rows that pass every rule.
    counts = df.groupBy(F.coalesce(first_failed_rule(rules), F.lit(0)).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    rule_table = spark.createDataFrame([(0, None)] + [(r.step, r.name) for r in rules], "step int, rule string")
    # At most 19 aggregated rows: a single-partition window is the right tool.
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.partitionBy().orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    removed = F.when(F.col("step") > 0, F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0))
    return (
        rule_table.join(counts, "step", "left")
        .select(
            "step",
            "rule",
            removed.cast("bigint").alias("removed"),
            F.sum(F.coalesce(F.col("n"), F.lit(0))).over(everything).alias("_total"),
        )
        .withColumn("remaining", (F.col("_total") - F.sum("removed").over(upto)).cast("bigint"))
        .filter(F.col("step") > 0)
        .select("step", "rule", "removed", "remaining")
        .orderBy("step")
    )


def leftover_missing(df: DataFrame) -> DataFrame:
    """Missing count per column, one wide aggregate, returned long."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in df.columns])).alias("m")
    ).select("m.column", "m.missing")
