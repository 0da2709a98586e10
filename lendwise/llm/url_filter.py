"""Judging of page addresses: explicit rules first, then templates learnt for each host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules of the registered query: what each decides, and host and path it holds for.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]], value: int) -> Column:
    """Verdict (0) or text (1) of the longest rule that fits, else null.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule[1].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def template_tree(shapes: DataFrame, depth: int, support: int, variety: float) -> DataFrame:
    """Generalise the segments of each host's paths, from the root down.

    ``shapes`` has host, segments, pages, blocked and allowed.  Where a node has
    a different segment for at least a ``variety`` share of its pages, those
    that fewer than ``support`` pages have become one wildcard branch.  Returns
    the rows with their ``template``.
    """
    tree = shapes.withColumn("template", F.lit(""))
    for level in range(depth):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        node = ["host", "template", "segment"]
        seen = tree.filter("segment is not null").groupBy(*node).agg(F.sum("pages").alias("seen"))
        varied = seen.groupBy("host", "template").agg((F.count("*") >= variety * F.sum("seen")).alias("varied"))
        often = seen.join(varied, ["host", "template"]).filter((F.col("seen") >= support) | ~F.col("varied")).drop("varied")
        tree = tree.join(often, node, "left").select(
            *shapes.columns,
            F.when(F.col("segment").isNull(), F.col("template"))
            .otherwise(F.concat("template", F.lit("/"), F.when(F.col("seen").isNull(), "*").otherwise(F.col("segment"))))
            .alias("template"),
        )
    return tree


def above(path: Column) -> Column:
    """The node of a template and all nodes over it, from the root down."""
    names = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))


def nearest_labels(branches: DataFrame) -> DataFrame:
    """Give each branch without labelled pages the counts of the nearest node over it that has some.

    ``branches`` has host, parent, tenth, b (blocked) and n (labelled); where a
    host has no labelled page, both counts stay 0.
    """
    known = branches.filter("n > 0").select("host", F.explode(above(F.col("parent"))).alias("node"), "b", "n")
    known = known.groupBy("host", "node").agg(F.sum("b").alias("b"), F.sum("n").alias("n"))
    bare = branches.filter("n = 0").select("host", "parent", "tenth", F.posexplode(above(F.col("parent"))).alias("level", "node"))
    found = bare.join(known, ["host", "node"], "left").groupBy("host", "parent", "tenth")
    counts = found.agg(F.max(F.when(F.col("n").isNotNull(), F.struct("level", "b", "n"))).alias("nearest"))
    zero = F.lit(0).cast("bigint")
    counts = counts.select("host", "parent", "tenth", F.coalesce("nearest.b", zero).alias("b"), F.coalesce("nearest.n", zero).alias("n"))
    return branches.filter("n > 0").unionByName(counts)


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    depth: int = 3,
    support: int = 20,
    variety: float = 0.5,
    weight: float = 5.0,
    reject_at: float = 0.8,
    key: str = "page_id",
    url: str = "url",
    labels: DataFrame | None = None,
) -> DataFrame:
    """Allow or block every address.

    The longest rule that fits decides.  Where none fits, the page's template
    does: the first ``depth`` path segments, with those that hold a digit and
    the rare ones as wildcards.  ``labels`` has the key of pages and whether
    they are ``bad``; other pages are labelled where a rule decides.  Sibling templates of a host whose blocked shares lie in the same
    tenth are merged, and a merged branch is rejected when its share of blocked
    pages, smoothed by ``weight`` pages of the overall share, is ``reject_at``
    or more.  Templates without labelled pages take the share of the nearest
    branch over them that has some, and the overall share if their host has none.

    Returns key, host, path, rule (null where none fits) and verdict.  A null
    address, or one without ``://``, has an empty host and path.  Repeated rows
    stay; an empty table gives no rows; other columns are not read.
    """
    parts = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    host, path = F.col("host"), F.col("path")
    segments = F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, depth)
    parts = parts.select(
        "key",
        "host",
        "path",
        longest_rule(host, path, rules, 1).alias("rule"),
        longest_rule(host, path, rules, 0).alias("decided"),
        F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)).alias("segments"),
    )
    known = parts.withColumn("label", F.col("decided"))
    if labels is not None:
        bad = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("bad").cast("boolean")).alias("bad"))
        known = parts.join(bad, "key", "left").withColumn("label", F.when(F.col("bad"), "block").when(~F.col("bad"), "allow").otherwise(F.col("decided")))
    blocked, allowed = (F.count(F.when(F.col("label") == v, 1)) for v in ("block", "allow"))
    shapes = written(
        known.groupBy("host", "segments").agg(F.count("*").alias("pages"), blocked.alias("blocked"), allowed.alias("allowed")),
        "url-shapes",
    )
    total = shapes.agg(F.sum("blocked").alias("b"), F.sum(F.col("blocked") + F.col("allowed")).alias("n")).first()
    prior = total.b / total.n if total.n else 0.0

    tree = written(template_tree(shapes, depth, support, variety), "url-templates")
    labelled = F.col("blocked") + F.col("allowed")
    templates = tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    templates = templates.withColumns(
        {
            "parent": F.regexp_replace("template", "/[^/]*$", ""),
            "tenth": F.when(labelled > 0, F.least(F.floor(10 * F.col("blocked") / labelled), F.lit(9))).otherwise(-1),
        }
    )
    branch = ["host", "parent", "tenth"]
    merged = templates.groupBy(*branch).agg(F.sum("blocked").alias("b"), F.sum(labelled).alias("n"))
    merged = nearest_labels(written(merged, "url-branches")).select(*branch, ((F.col("b") + weight * prior) / (F.col("n") + weight) >= reject_at).alias("reject"))
    judged = templates.join(merged, branch).select("host", "template", "reject")
    verdicts = tree.join(judged, ["host", "template"]).select("host", "segments", "reject")
    return parts.join(verdicts, ["host", "segments"], "left").select(
        F.col("key").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("decided", F.when(F.col("reject"), "block").otherwise("allow")).alias("verdict"),
    )


def page_labels(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages that show a labelled document: page_id and whether the document is toxic (``bad``).

    The last number in the path names the document; the page must also hold the
    first 20 characters of its first line.
    """
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1)
    named = pages.select("page_id", "html", F.when(number != "", number).cast("bigint").alias("doc_id"))
    opening = docs.select("doc_id", F.substring(F.substring_index("text", "\n", 1), 1, 20).alias("opening")).filter("opening <> ''")
    shown = named.join(labels.filter("toxic is not null").select("doc_id", "toxic"), "doc_id").join(opening, "doc_id")
    return shown.filter(F.col("html").contains(F.col("opening"))).select("page_id", (F.col("toxic") == 1).alias("bad"))


def url_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the addresses of all pages, learning from those that show a labelled document."""
    pages, docs, labels = (read_table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    return judge_urls(pages, RULES, labels=page_labels(pages, docs, labels))
