"""Where lenders take applications from: mostly-minority tracts by metro area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise import columns as C
from lendwise.functions.text import null_if_in, plain_number, strip_ws
from lendwise.operators.cleaning import action_code
from lendwise.plans import common
from lendwise.plans.cleaning import WHITE_SPACE_SQL, number_sql

MINORITY = "tract_minority_population_percent"
_MISSING_SQL = ", ".join(f"'{t}'" for t in C.MISSING_TOKENS_STAGE1)

MINORITY_AREA_REPORT_SQL = f"""
WITH ws AS (SELECT {WHITE_SPACE_SQL} AS w),
t AS (SELECT DISTINCT application_id, lei, trim(derived_msa_md, ws.w) AS area, trim(action_taken, ws.w) AS action,
  trim({MINORITY}, ws.w) AS minority FROM loan_applications, ws),
a AS (SELECT lei, area, {number_sql("minority")} AS minority FROM t
  WHERE {number_sql("action")} IN (1, 2, 3) AND area NOT IN ({_MISSING_SQL})),
l AS (SELECT area, lei, count(*) AS n, count(*) FILTER (WHERE minority > 50) AS m FROM a WHERE minority IS NOT NULL GROUP BY ALL)
SELECT l.area AS derived_msa_md, l.lei, l.n AS applications, l.m AS minority_applications, l.m / l.n AS share,
  count(p.lei) AS peers, sum(p.m) / sum(p.n) AS peer_share, l.m / l.n - sum(p.m) / sum(p.n) AS gap
FROM l LEFT JOIN l p ON p.area = l.area AND p.lei <> l.lei AND 2 * p.n >= l.n AND p.n <= 2 * l.n
GROUP BY l.area, l.lei, l.n, l.m
"""


def with_peers(lenders: DataFrame) -> DataFrame:
    """Add ``peers`` to lenders of an area, and the applications of all peers together.

    Peers have at least half and at most twice a lender's applications.  Lenders
    are not paired: running sums over the sizes found in an area are read at both
    ends of a lender's range.  An area has no more sizes than lenders.
    """
    size, names = F.col("applications"), ["lenders", "minority", "total"]
    sizes = lenders.groupBy("area", "applications").agg(
        F.count("*").alias("lenders"), F.sum("minority_applications").alias("minority"), F.sum("applications").alias("total")
    )
    # Sizes are doubled, so that half a size is a whole number.  Step 0 reads before, step 2 after the sizes at its place.
    point = lambda place, step: F.struct(
        place.alias("place"), F.lit(step).alias("step"), *[(F.col(c) if step == 1 else F.lit(0).cast("long")).alias(c) for c in names]
    )
    points = sizes.select("area", "applications", F.explode(F.array(point(size, 0), point(size * 2, 1), point(size * 4, 2))).alias("p"))
    so_far = Window.partitionBy("area").orderBy("p.place", "p.step").rowsBetween(Window.unboundedPreceding, 0)
    sums = points.select("area", "applications", "p.step", *[F.sum(f"p.{c}").over(so_far).alias(c) for c in names])
    between = lambda c: F.max(F.when(F.col("step") == 2, F.col(c))) - F.max(F.when(F.col("step") == 0, F.col(c)))
    ranges = sums.groupBy("area", "applications").agg(*[between(c).alias(c) for c in names])
    return lenders.join(ranges, ["area", "applications"]).select(
        *lenders.columns,
        (F.col("lenders") - 1).alias("peers"),
        (F.col("minority") - F.col("minority_applications")).alias("peer_minority"),
        (F.col("total") - size).alias("peer_applications"),
    )


def minority_area_report(applications: DataFrame) -> DataFrame:
    """Share of a lender's applications in a metro area that come from mostly-minority tracts, against lenders of similar size there.

    Only decided applications with a known area and tract count, a record
    delivered twice once.  Without peers, their share and the gap are null.
    """
    area = null_if_in(strip_ws(F.col("derived_msa_md")), C.MISSING_TOKENS_STAGE1)
    rows = applications.select(
        C.KEY, "lei", action_code(F.col(C.OUTCOME)).alias("code"), area.alias("area"), plain_number(strip_ws(F.col(MINORITY))).alias("minority")
    )
    rows = rows.filter(F.col("code").isin(1.0, 2.0, 3.0) & F.col("area").isNotNull() & F.col("minority").isNotNull())
    lenders = rows.dropDuplicates([C.KEY]).groupBy("area", "lei").agg(
        F.count("*").alias("applications"), F.count_if(F.col("minority") > 50).alias("minority_applications")
    )
    share = F.col("minority_applications") / F.col("applications")
    peer_share = F.when(F.col("peers") > 0, F.col("peer_minority") / F.col("peer_applications"))
    return with_peers(lenders).select(
        F.col("area").alias("derived_msa_md"), "lei", "applications", "minority_applications", share.alias("share"),
        "peers", peer_share.alias("peer_share"), (share - peer_share).alias("gap"),
    )


def minority_area_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenders against their peers in each metro area, over all decided applications."""
    return minority_area_report(common.raw_applications(spark, data_dir))
