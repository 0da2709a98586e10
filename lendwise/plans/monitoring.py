"""Batch monitoring: data summaries of an upload and drift against the reference upload.

The reference upload is the earliest one (ties to the lowest id).  Unless a
batch is named, single-batch summaries describe the reference upload and
drift compares the most recent upload with it.  ``*_SQL`` constants restate
the results in DuckDB SQL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import columns as C
from lendwise.operators import evaluation as V
from lendwise.operators import features as FT
from lendwise.operators import monitoring as D
from lendwise.session import materialize, scratch_path
from lendwise.sources.records import Records
from lendwise.sources.reports import read_report_json, sink_report_json
from lendwise.sources.tables import read_table

DEFAULT_MODEL = "gbm_m02"

# Roles of the upload table's data columns, in table order.
NUMERIC_COLUMNS = [
    "loan_amount", "property_value", "income", "loan_term", "tract_population", "tract_minority_population_percent",
    "ffiec_msa_md_median_family_income", "tract_to_msa_income_percentage", "tract_owner_occupied_units",
    "tract_median_age_of_housing_units", "log_loan_amount", "log_property_value", "log_income", "loan_to_value_ratio",
]
CATEGORICAL_COLUMNS = [
    "state_code", "county_code", "conforming_loan_limit", "loan_type", "loan_purpose", "lien_status",
    "open_end_line_of_credit", "business_or_commercial_purpose", "occupancy_type", "applicant_credit_score_type",
    "co_applicant_credit_score_type", "applicant_age", "co_applicant_age", "has_co_applicant", "loan_approved",
]

# ----------------------------------------------------------------- SQL (DuckDB)

_REF = "(SELECT batch_id FROM scoring_batches ORDER BY uploaded_at, batch_id LIMIT 1)"
_CUR = "(SELECT batch_id FROM scoring_batches ORDER BY uploaded_at DESC, batch_id DESC LIMIT 1)"


def _long_num(cols: list[str], src: str, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {extra}'{c}' AS col, side, CAST({c} AS DOUBLE) AS v FROM {src} WHERE {c} IS NOT NULL" for c in cols
    )


def _long_txt(cols: list[str], src: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS col, side, CAST({c} AS VARCHAR) AS value FROM {src} WHERE {c} IS NOT NULL" for c in cols
    )


def _wasserstein_sql(grp: str) -> str:
    """CTEs over ``ln(<grp>col, side, v)`` giving ``ws(<grp>col, n_ref, n_cur, score)``."""
    return f"""
wc AS (SELECT {grp}col, v, count(*) FILTER (WHERE side = 'ref') AS cr, count(*) FILTER (WHERE side = 'cur') AS cc FROM ln GROUP BY ALL),
wr AS (SELECT *, sum(cr) OVER w AS fr, sum(cc) OVER w AS fc, sum(cr) OVER (PARTITION BY {grp}col) AS nr,
          sum(cc) OVER (PARTITION BY {grp}col) AS nc, lead(v) OVER (PARTITION BY {grp}col ORDER BY v) AS nv
       FROM wc WINDOW w AS (PARTITION BY {grp}col ORDER BY v ROWS UNBOUNDED PRECEDING)),
wa AS (SELECT {grp}col, any_value(nr) AS n_ref, any_value(nc) AS n_cur,
          sum(CASE WHEN nv IS NOT NULL THEN abs(fr / nr - fc / nc) * (nv - v) END) AS area FROM wr GROUP BY ALL),
wsd AS (SELECT {grp}col, stddev_pop(v) AS sd FROM ln WHERE side = 'ref' GROUP BY ALL),
ws AS (SELECT wa.*, CASE WHEN n_ref > 0 AND n_cur > 0 THEN coalesce(area, 0) / greatest(wsd.sd, 0.001) END AS score
       FROM wa LEFT JOIN wsd USING ({grp}col))"""


_JS = """
jc AS (SELECT col, value, count(*) FILTER (WHERE side = 'ref') AS cr, count(*) FILTER (WHERE side = 'cur') AS cc FROM lt GROUP BY ALL),
jt AS (SELECT *, sum(cr) OVER (PARTITION BY col) AS nr, sum(cc) OVER (PARTITION BY col) AS nc FROM jc),
jk AS (SELECT col, any_value(nr) AS nr, any_value(nc) AS nc,
         sum(CASE WHEN cr > 0 THEN (cr / nr) * ln((cr / nr) / (((cr / nr) + (cc / nc)) / 2.0)) ELSE 0 END) AS kp,
         sum(CASE WHEN cc > 0 THEN (cc / nc) * ln((cc / nc) / (((cr / nr) + (cc / nc)) / 2.0)) ELSE 0 END) AS kq
       FROM jt GROUP BY col),
js AS (SELECT col, CASE WHEN nr > 0 AND nc > 0 THEN sqrt(greatest(0.5 * kp + 0.5 * kq, 0)) END AS score FROM jk)"""

_SIDES = f"""
sides AS (SELECT *, 'ref' AS side FROM scoring_batches WHERE batch_id = {_REF}
          UNION ALL SELECT *, 'cur' AS side FROM scoring_batches WHERE batch_id = {_CUR})"""

DRIFT_WASSERSTEIN_SQL = f"""WITH {_SIDES},
ln AS ({_long_num(NUMERIC_COLUMNS, "sides")}), {_wasserstein_sql("")},
cols(pos, col) AS (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC_COLUMNS))})
SELECT cols.col AS "column", CAST(coalesce(n_ref, 0) AS BIGINT) AS n_ref, CAST(coalesce(n_cur, 0) AS BIGINT) AS n_cur, score,
  coalesce(score >= 0.1, false) AS drifted
FROM cols LEFT JOIN ws USING (col)
"""

DRIFT_JENSEN_SHANNON_SQL = f"""WITH {_SIDES},
lt AS ({_long_txt(CATEGORICAL_COLUMNS, "sides")}), {_JS},
cols(pos, col) AS (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(CATEGORICAL_COLUMNS))})
SELECT cols.col AS "column", score, coalesce(score >= 0.1, false) AS drifted FROM cols LEFT JOIN js USING (col)
"""

DRIFTED_COLUMNS_SQL = f"""WITH {_SIDES},
ln AS ({_long_num(NUMERIC_COLUMNS, "sides")}), {_wasserstein_sql("")},
lt AS ({_long_txt(CATEGORICAL_COLUMNS, "sides")}), {_JS},
allc AS (SELECT c.col, ws.score FROM (VALUES {", ".join(f"('{c}')" for c in NUMERIC_COLUMNS)}) c(col) LEFT JOIN ws USING (col)
         UNION ALL SELECT c.col, js.score FROM (VALUES {", ".join(f"('{c}')" for c in CATEGORICAL_COLUMNS)}) c(col) LEFT JOIN js USING (col))
SELECT CAST(count(*) AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE score >= 0.1) AS INTEGER) AS drifted,
  count(*) FILTER (WHERE score >= 0.1) / count(*) AS drift_share, count(*) FILTER (WHERE score >= 0.1) / count(*) >= 0.5 AS dataset_drift
FROM allc
"""

_BATCH = f"b AS (SELECT * FROM scoring_batches WHERE batch_id = {_REF})"

COLUMN_KINDS_SQL = f"""WITH {_BATCH}
SELECT * FROM (VALUES ('row_count', (SELECT count(*) FROM b)), ('column_count', 29), ('numerical', 14),
  ('categorical', 15), ('datetime', 0), ('text', 0)) t(metric, value)
"""

NUMERIC_PROFILE_SQL = f"""WITH {_BATCH},
ln AS ({" UNION ALL ".join(f"SELECT {i} AS pos, '{c}' AS col, {c} AS v FROM b" for i, c in enumerate(NUMERIC_COLUMNS))})
SELECT col AS "column", CAST(count(v) AS BIGINT) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean,
  stddev_samp(v) AS std, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75
FROM ln GROUP BY pos, col
"""

UNIQUE_VALUE_COUNTS_SQL = f"""WITH {_BATCH},
lt AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM b WHERE {c} IS NOT NULL" for c in CATEGORICAL_COLUMNS)})
SELECT col AS "column", value, CAST(count(*) AS BIGINT) AS count, count(*) / (SELECT count(*) FROM b) AS share FROM lt GROUP BY ALL
"""

_DATA = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
_DATA_ORDERED = [
    "loan_amount", "property_value", "income", "loan_term", "tract_population", "tract_minority_population_percent",
    "ffiec_msa_md_median_family_income", "tract_to_msa_income_percentage", "tract_owner_occupied_units",
    "tract_median_age_of_housing_units", "state_code", "county_code", "conforming_loan_limit", "loan_type",
    "loan_purpose", "lien_status", "open_end_line_of_credit", "business_or_commercial_purpose", "occupancy_type",
    "applicant_credit_score_type", "co_applicant_credit_score_type", "applicant_age", "co_applicant_age",
    "has_co_applicant", "loan_approved", "log_loan_amount", "log_property_value", "log_income", "loan_to_value_ratio",
]

MISSING_VALUE_COUNTS_SQL = f"""WITH {_BATCH},
m AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS n FROM b" for c in _DATA)})
SELECT col AS "column", CAST(missing AS BIGINT) AS missing, CASE WHEN n > 0 THEN missing / n END AS share FROM m
UNION ALL SELECT '__all__', CAST(sum(missing) AS BIGINT), CASE WHEN sum(n) > 0 THEN sum(missing) / sum(n) END FROM m
"""

EMPTY_ROWS_AND_COLUMNS_SQL = f"""WITH {_BATCH}
SELECT CAST((SELECT count(*) FROM b WHERE {" AND ".join(f"{c} IS NULL" for c in _DATA)}) AS BIGINT) AS empty_rows,
  CAST(({" + ".join(f"(SELECT CASE WHEN count({c}) = 0 THEN 1 ELSE 0 END FROM b)" for c in _DATA)}) AS INTEGER) AS empty_columns
"""

DUPLICATED_ROWS_SQL = f"""WITH {_BATCH}
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(_DATA_ORDERED)} FROM b)) AS BIGINT) AS duplicated_rows FROM b
"""

_TYPES = {c: ("double" if c in NUMERIC_COLUMNS else "int" if c in ("has_co_applicant", "loan_approved") else "string")
          for c in _DATA_ORDERED}
_SAME_TYPE_PAIRS = [(a, b) for i, a in enumerate(_DATA_ORDERED) for b in _DATA_ORDERED[i + 1:] if _TYPES[a] == _TYPES[b]]

DUPLICATED_COLUMNS_SQL = f"""WITH {_BATCH},
p AS ({" UNION ALL ".join(f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT DISTINCT FROM {b}) / count(*) AS share FROM b" for a, b in _SAME_TYPE_PAIRS)})
SELECT a, b, share, share = 1 AS exact FROM p WHERE share >= 0.95
"""

CONSTANT_COLUMNS_SQL = f"""WITH {_BATCH},
lt AS ({" UNION ALL ".join(f"SELECT {i} AS pos, '{c}' AS col, CAST({c} AS VARCHAR) AS value FROM b" for i, c in enumerate(_DATA_ORDERED))}),
c AS (SELECT pos, col, value, count(*) AS n FROM lt GROUP BY ALL),
t AS (SELECT pos, col, max(n) / sum(n) AS top_share FROM c GROUP BY ALL)
SELECT col AS "column", top_share, top_share = 1 AS constant, top_share >= 0.95 AS almost_constant FROM t
"""

DRIFT_BY_STATE_SQL = f"""WITH
sides AS (SELECT *, CASE WHEN batch_id = {_REF} THEN 'ref' ELSE 'cur' END AS side FROM scoring_batches WHERE state_code IS NOT NULL),
ln AS ({_long_num(["loan_amount", "income", "loan_to_value_ratio"], "sides", "state_code, ")}),
{_wasserstein_sql("state_code, ")}
SELECT state_code, col AS "column", CAST(n_ref AS BIGINT) AS n_ref, CAST(n_cur AS BIGINT) AS n_cur, score,
  coalesce(score >= 0.1, false) AS drifted
FROM ws WHERE n_ref > 0 AND n_cur > 0
"""

_MON_NUM = ["loan_amount", "property_value", "income", "loan_to_value_ratio", "predicted_probability_approved"]
_MON_CAT = ["loan_approved", "loan_purpose", "occupancy_type", "predicted_label_custom_threshold"]

DRIFT_REPORT_SQL = f"""WITH
lg AS (SELECT application_id, batch_id, any_value(predicted_probability_approved) AS predicted_probability_approved
       FROM prediction_log WHERE model_id = '{DEFAULT_MODEL}' GROUP BY ALL),
sc AS (SELECT b.*, lg.predicted_probability_approved,
         CASE WHEN lg.predicted_probability_approved IS NULL THEN NULL WHEN lg.predicted_probability_approved >= 0.65 THEN 1 ELSE 0 END
           AS predicted_label_custom_threshold
       FROM scoring_batches b LEFT JOIN lg USING (application_id, batch_id)),
sides AS (SELECT *, 'ref' AS side FROM sc WHERE batch_id = {_REF} UNION ALL SELECT *, 'cur' AS side FROM sc WHERE batch_id = {_CUR}),
ln AS ({_long_num(_MON_NUM, "sides")}), {_wasserstein_sql("")},
lt AS ({_long_txt(_MON_CAT, "sides")}), {_JS},
cols(pos, col, kind) AS (VALUES {", ".join(f"({i}, '{c}', 'numerical')" for i, c in enumerate(_MON_NUM))},
  {", ".join(f"({i + len(_MON_NUM)}, '{c}', 'categorical')" for i, c in enumerate(_MON_CAT))}),
sc2 AS (SELECT cols.pos, cols.col, cols.kind, coalesce(ws.score, js.score) AS score FROM cols
        LEFT JOIN ws ON ws.col = cols.col AND cols.kind = 'numerical' LEFT JOIN js ON js.col = cols.col AND cols.kind = 'categorical')
SELECT col AS "column", kind, score, coalesce(score >= 0.1, false) AS drifted FROM sc2
UNION ALL
SELECT '__dataset__', 'dataset', count(*) FILTER (WHERE score >= 0.1) / count(*), count(*) FILTER (WHERE score >= 0.1) / count(*) >= 0.5 FROM sc2
"""

SWAP_DRIFT_DEMO_SQL = f"""WITH {_BATCH},
f AS (SELECT loan_amount, property_value FROM b ORDER BY application_id LIMIT 1)
SELECT 'original' AS version, 'loan_amount' AS feature, CAST((SELECT count(*) FROM b) AS BIGINT) AS rows,
  (SELECT avg(loan_amount) FROM b) AS mean, (SELECT loan_amount FROM f) AS first_value
UNION ALL SELECT 'original', 'property_value', CAST((SELECT count(*) FROM b) AS BIGINT), (SELECT avg(property_value) FROM b), (SELECT property_value FROM f)
UNION ALL SELECT 'changed', 'loan_amount', CAST((SELECT count(*) FROM b) AS BIGINT), (SELECT avg(property_value) FROM b), (SELECT property_value FROM f)
UNION ALL SELECT 'changed', 'property_value', CAST((SELECT count(*) FROM b) AS BIGINT), (SELECT avg(loan_amount) FROM b), (SELECT loan_amount FROM f)
"""

SCORE_DRIFT_BY_MODEL_SQL = f"""WITH
lg AS (SELECT application_id, batch_id, model_id, any_value(predicted_probability_approved) AS p
       FROM prediction_log WHERE predicted_probability_approved IS NOT NULL GROUP BY ALL),
ref AS (SELECT model_id, p AS v FROM lg WHERE batch_id = {_REF}),
cur AS (SELECT model_id, batch_id, p AS v FROM lg WHERE batch_id <> {_REF}),
pairs AS (SELECT DISTINCT model_id, batch_id FROM cur),
ln AS (SELECT pairs.model_id, pairs.batch_id, 'p' AS col, 'ref' AS side, ref.v FROM pairs JOIN ref USING (model_id)
       UNION ALL SELECT model_id, batch_id, 'p', 'cur', v FROM cur),
{_wasserstein_sql("model_id, batch_id, ")}
SELECT model_id, batch_id, CAST(n_ref AS BIGINT) AS n_ref, CAST(n_cur AS BIGINT) AS n_cur, score,
  coalesce(score >= 0.1, false) AS drifted
FROM ws
"""

# -------------------------------------------------------------------- helpers

REPORT_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("drifted", T.BooleanType()),
])


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_batches")


def batch_rows(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Rows of one upload (default: the reference upload), repeated rows included."""
    b = batches(spark, data_dir)
    bid = D.earliest_batch(b) if batch_id is None else batch_id
    return b.filter(F.col("batch_id") == F.lit(bid))


def scored_batch(batch: DataFrame, log: DataFrame, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Upload rows with the model's logged probability (NULL when unscored) and decision at 0.65."""
    scores = V.distinct_log(log.filter(F.col("model_id") == model_id), scored_only=False).select(
        "application_id", "batch_id", C.PROBABILITY
    )
    joined = batch.join(scores, ["application_id", "batch_id"], "left")
    return joined.withColumn(C.PREDICTED_LABEL, D.predicted_label(F.col(C.PROBABILITY)))


# -------------------------------------------------------------------- queries


def _ref_cur(spark: SparkSession, data_dir: str, current: int | None) -> tuple[DataFrame, DataFrame]:
    b = batches(spark, data_dir)
    ref_id = D.earliest_batch(b)
    cur_id = D.latest_batch(b) if current is None else current
    return b.filter(F.col("batch_id") == ref_id), b.filter(F.col("batch_id") == cur_id)


def column_kinds_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Row count, column count and counts of numerical, categorical, datetime and text columns."""
    return D.column_kinds(batch_rows(spark, data_dir, batch_id))


def drift_wasserstein_query(spark: SparkSession, data_dir: str, current: int | None = None) -> DataFrame:
    """Normalised earth mover's distance of each numerical column, current upload vs reference."""
    ref, cur = _ref_cur(spark, data_dir, current)
    num, _ = D.column_roles(ref)
    return D.drift_scores(ref, cur, num, []).orderBy("pos").select("column", "n_ref", "n_cur", "score", "drifted")


def drift_jensen_shannon_query(spark: SparkSession, data_dir: str, current: int | None = None) -> DataFrame:
    """Jensen-Shannon distance of each categorical column, current upload vs reference."""
    ref, cur = _ref_cur(spark, data_dir, current)
    _, cat = D.column_roles(ref)
    return D.drift_scores(ref, cur, [], cat).orderBy("pos").select("column", "score", "drifted")


def drifted_columns_query(spark: SparkSession, data_dir: str, current: int | None = None) -> DataFrame:
    """How many columns of the current upload drifted against the reference, and the verdict."""
    ref, cur = _ref_cur(spark, data_dir, current)
    num, cat = D.column_roles(ref)
    return D.dataset_drift(D.drift_scores(ref, cur, num, cat))


def numeric_profile_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Min, max, mean, spread and quartiles of each numerical column of one upload."""
    b = batch_rows(spark, data_dir, batch_id)
    num, _ = D.column_roles(b)
    return D.numeric_profile(b, num)


def unique_value_counts_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Count and share of each value of every categorical column of one upload."""
    b = batch_rows(spark, data_dir, batch_id)
    _, cat = D.column_roles(b)
    return D.unique_value_counts(b, cat)


def missing_value_counts_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Missing values per column and over all cells of one upload."""
    b = batch_rows(spark, data_dir, batch_id)
    return D.missing_value_counts(b, D.data_columns(b))


def empty_rows_and_columns_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Entirely missing rows and columns of one upload."""
    b = batch_rows(spark, data_dir, batch_id)
    return D.empty_rows_and_columns(b, D.data_columns(b))


def duplicated_rows_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Rows of one upload that repeat an earlier row, ignoring the ids."""
    b = batch_rows(spark, data_dir, batch_id)
    return D.duplicated_rows(b, D.data_columns(b))


def duplicated_columns_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Column pairs of one upload equal on all or almost all rows."""
    b = batch_rows(spark, data_dir, batch_id)
    return D.duplicated_columns(b, D.data_columns(b))


def constant_columns_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Columns of one upload with one value, or one value on at least 95% of rows."""
    b = batch_rows(spark, data_dir, batch_id)
    return D.constant_columns(b, D.data_columns(b))


STATE_DRIFT_COLUMNS = ["loan_amount", "income", "loan_to_value_ratio"]


def drift_by_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: drift of amount, income and ratio of all later uploads against the reference."""
    b = batches(spark, data_dir).filter(F.col("state_code").isNotNull())
    ref_id = D.earliest_batch(batches(spark, data_dir))
    tagged = b.withColumn("side", F.when(F.col("batch_id") == ref_id, F.lit("ref")).otherwise(F.lit("cur")))
    long = D.long_numeric(tagged, STATE_DRIFT_COLUMNS, keep=["state_code"])
    w = D.wasserstein(long, ["state_code", "column"])
    return w.filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0)).select(
        "state_code", "column", "n_ref", "n_cur", "score",
        F.coalesce(F.col("score") >= F.lit(C.DRIFT_THRESHOLD), F.lit(False)).alias("drifted"),
    )


def drift_report(ref: DataFrame, cur: DataFrame) -> DataFrame:
    """Monitored columns present on both sides, their drift, and a '__dataset__' verdict row."""
    num, cat = D.monitored_columns(ref, cur)
    scores = D.drift_scores(ref, cur, num, cat)
    verdict = D.dataset_drift(scores).select(
        F.lit(10_000).alias("pos"), F.lit("__dataset__").alias("column"), F.lit("dataset").alias("kind"),
        F.col("drift_share").alias("score"), F.col("dataset_drift").alias("drifted"),
    )
    return scores.select("pos", "column", "kind", "score", "drifted").unionByName(verdict).orderBy("pos").drop("pos")


def drift_report_query(spark: SparkSession, data_dir: str, current: int | None = None, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Drift of the scored current upload against the scored reference upload; written as JSON."""
    log = read_table(spark, data_dir, "prediction_log")
    ref, cur = _ref_cur(spark, data_dir, current)
    report = drift_report(scored_batch(ref, log, model_id), scored_batch(cur, log, model_id))
    path = scratch_path(spark, "drift_report")
    sink_report_json(report, path)
    return read_report_json(spark, path, REPORT_SCHEMA)


def report_json_export_query(spark: SparkSession, data_dir: str, current: int | None = None, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Write the drift report as JSON lines and read it back."""
    log = read_table(spark, data_dir, "prediction_log")
    ref, cur = _ref_cur(spark, data_dir, current)
    report = drift_report(scored_batch(ref, log, model_id), scored_batch(cur, log, model_id))
    path = scratch_path(spark, "report_json")
    sink_report_json(report, path)
    return read_report_json(spark, path, REPORT_SCHEMA)


def swap_drift_demo_query(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Exchange two numeric columns of an upload to make a drifted copy; summarise the change."""
    batch = batch_rows(spark, data_dir, batch_id)
    a, b = FT.select_swap_features(batch)
    changed = FT.swap_columns(batch, a, b)
    out = scratch_path(spark, "swap_demo")
    changed.write.mode("overwrite").parquet(f"{out}/changed")
    summary = D.swap_summary(batch, spark.read.parquet(f"{out}/changed"), a, b)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def baseline_summary(batch: DataFrame) -> DataFrame:
    """Data summary of one scored upload as a long table (metric, column, key, value)."""
    cols = D.data_columns(batch)
    codes = C.INT_CATEGORICAL + [C.PREDICTED_LABEL]
    num, cat = D.column_roles(batch, int_categorical=codes)
    text = lambda value: F.lit(value).cast("string")

    def part(table: DataFrame, metric: str, column, *values) -> DataFrame:
        """Rows of one summary: each value is a key and the number that it has."""
        pairs = F.array(*[F.struct(k.alias("key"), v.cast("double").alias("value")) for k, v in values])
        return table.select(F.lit(metric).alias("metric"), column.alias("column"), F.inline(pairs))

    profiled = ["count", "min", "max", "mean", "std", "p25", "p50", "p75"]
    col = F.col
    parts = [
        part(D.column_kinds(batch, int_categorical=codes), "column_kinds", text(None), (col("metric"), col("value"))),
        part(D.numeric_profile(batch, num), "numeric_profile", col("column"), *[(text(m), col(m)) for m in profiled]),
        part(D.unique_value_counts(batch, cat), "value_share", col("column"), (col("value"), col("share"))),
        part(D.missing_value_counts(batch, cols), "missing_share", col("column"), (text(None), col("share"))),
        part(D.empty_rows_and_columns(batch, cols), "empty", text(None), (text("rows"), col("empty_rows")), (text("columns"), col("empty_columns"))),
        part(D.duplicated_rows(batch, cols), "duplicated_rows", text(None), (text("rows"), col("duplicated_rows"))),
        part(D.duplicated_columns(batch, cols), "duplicated_columns", col("a"), (col("b"), col("share"))),
        part(D.constant_columns(batch, cols), "top_share", col("column"), (text(None), col("top_share"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_report_query(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Data summary of the scored reference upload over all its columns."""
    log = read_table(spark, data_dir, "prediction_log")
    return baseline_summary(scored_batch(batch_rows(spark, data_dir), log, model_id))


class StoredReference:
    """The reference upload as monitoring needs it later: value curves, category shares and a summary report.

    It is kept in a shared folder.  Later runs compare uploads with what is
    stored and never read the reference upload again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.records = Records(spark, f"{self.root}/references", "batch_id bigint, path string")

    def _stored(self) -> Row | None:
        return self.records.read().orderBy("path").first()

    @property
    def batch_id(self) -> int | None:
        """The upload that is the reference, if one is stored."""
        stored = self._stored()
        return stored and stored["batch_id"]

    def fix(self, upload: DataFrame, batch_id: int) -> None:
        """Store a scored upload as the reference; it stays the reference for good."""
        path = f"{self.root}/reference-{batch_id}-{uuid.uuid4().hex[:8]}"
        side = upload.withColumn("side", F.lit("ref"))
        num, cat = monitored(upload)
        D.value_curves(D.long_numeric(side, num)).write.parquet(f"{path}/curves")
        D.category_shares(D.long_text(side, cat)).write.parquet(f"{path}/shares")
        baseline_summary(upload).write.parquet(f"{path}/summary")
        self.records.add(batch_id, path)

    def read(self, part: str) -> DataFrame:
        """One of 'curves', 'shares' and 'summary'."""
        return self.spark.read.parquet(f"{self._stored()['path']}/{part}")


def monitored(scored: DataFrame) -> tuple[list[str], list[str]]:
    return [c for c in C.MONITORED_NUMERIC if c in scored.columns], [c for c in C.MONITORED_CATEGORICAL if c in scored.columns]


def drift_from(reference: StoredReference, uploads: DataFrame) -> DataFrame:
    """Drift of every upload against the stored reference: a row per monitored column and a verdict, one report per upload."""
    return drift_rows(uploads, reference.read("curves"), reference.read("shares"))


def monitor_batches(scored: DataFrame, ref_id: int) -> DataFrame:
    """Drift of every later upload against the reference, which is among the rows; one report per upload."""
    num, cat = monitored(scored)
    ref = scored.filter(F.col("batch_id") == ref_id).withColumn("side", F.lit("ref"))
    return drift_rows(scored.filter(F.col("batch_id") != ref_id), D.value_curves(D.long_numeric(ref, num)), D.category_shares(D.long_text(ref, cat)))


def drift_rows(cur: DataFrame, curves: DataFrame, shares: DataFrame) -> DataFrame:
    """Drift of every upload against value curves and category shares.  All uploads are compared in the same jobs."""
    num, cat = monitored(cur)
    ids = cur.select("batch_id").distinct()
    cur_side = cur.withColumn("side", F.lit("cur"))
    parts = []
    if num:
        w = D.wasserstein_to_curves(curves, D.long_numeric(cur_side, num, keep=["batch_id"]))
        parts.append(w.select("batch_id", "column", F.lit("numerical").alias("kind"), "score"))
    if cat:
        js = D.jensen_shannon_to_shares(shares, D.long_text(cur_side, cat, keep=["batch_id"]))
        parts.append(js.select("batch_id", "column", F.lit("categorical").alias("kind"), "score"))
    scores = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    grid_rows = [(i, c, "numerical") for i, c in enumerate(num)] + [(len(num) + i, c, "categorical") for i, c in enumerate(cat)]
    grid = cur.sparkSession.createDataFrame(grid_rows, "pos int, column string, kind string")
    full = ids.withColumn("_k", F.lit(1)).join(F.broadcast(grid.withColumn("_k", F.lit(1))), "_k").drop("_k")
    per_col = full.join(scores, ["batch_id", "column", "kind"], "left").select(
        "batch_id", "pos", "column", "kind", "score",
        F.coalesce(F.col("score") >= F.lit(C.DRIFT_THRESHOLD), F.lit(False)).alias("drifted"),
    )
    verdict = per_col.groupBy("batch_id").agg(
        (F.count_if(F.col("drifted")) / F.count(F.lit(1))).alias("score")
    ).select("batch_id", F.lit(10_000).alias("pos"), F.lit("__dataset__").alias("column"), F.lit("dataset").alias("kind"),
             "score", (F.col("score") >= F.lit(C.DATASET_DRIFT_SHARE)).alias("drifted"))
    return per_col.unionByName(verdict).select("batch_id", "column", "kind", "score", "drifted")


def monitor_uploads(uploads: DataFrame, log: DataFrame, store: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score uploads from the log and report the drift of each against the reference in ``store``.

    The first run fixes its earliest upload as the reference and writes its
    summary report there.  Later runs may be given new uploads only.
    """
    reference = StoredReference(uploads.sparkSession, store)
    if reference.batch_id is None:
        first = D.earliest_batch(uploads)
        reference.fix(materialize(scored_batch(uploads.filter(F.col("batch_id") == first), log, model_id), "reference-upload"), first)
    later = uploads.filter(F.col("batch_id") != reference.batch_id)
    return drift_from(reference, materialize(scored_batch(later, log, model_id), "scored-uploads"))


def monitor_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix the first upload as reference in a new store, with its summary report, and report drift of each later one."""
    log = read_table(spark, data_dir, "prediction_log")
    return monitor_uploads(batches(spark, data_dir), log, scratch_path(spark, "monitoring"))


def score_drift_by_model(log: DataFrame, ref_id: int) -> DataFrame:
    """Per model and later upload: distance of the logged score distribution to the reference upload's."""
    scores = V.distinct_log(log).select("model_id", "batch_id", F.lit("p").alias("column"), F.col(C.PROBABILITY).alias("v"))
    ref = scores.filter(F.col("batch_id") == ref_id).drop("batch_id")
    cur = scores.filter(F.col("batch_id") != ref_id)
    w = D.wasserstein_vs_reference(ref, cur, ["model_id", "batch_id"], ref_key=["model_id"])
    return w.select(
        "model_id", "batch_id", "n_ref", "n_cur", "score",
        F.coalesce(F.col("score") >= F.lit(C.DRIFT_THRESHOLD), F.lit(False)).alias("drifted"),
    )


def score_drift_by_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each model's logged approval scores, upload by upload, against the reference upload."""
    log = read_table(spark, data_dir, "prediction_log")
    return score_drift_by_model(log, D.earliest_batch(batches(spark, data_dir)))
