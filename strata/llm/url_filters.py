"""URL filtering by explicit rules and by learned path templates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import ascii_lower, materialise, table


@dataclass(frozen=True)
class UrlRule:
    """Allow or block all pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: The rules in force.
RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

#: A segment with more different siblings than this is variable, as is one that holds a digit.
MAX_SIBLINGS = 50
#: Levels of a path that the tree tells apart.
LEVELS = 16
#: Labelled pages that the prior counts for.
PRIOR_PAGES = 5.0
#: A template is rejected from this smoothed share of blocked pages on.
REJECT_SHARE = 0.8
#: Branches whose blocked share is within so many standard errors of their siblings' are merged.
MERGE_ERRORS = 2.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """Struct of the longest fitting rule's ``rule`` text and ``verdict``; NULL if none fits."""
    chosen = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def path_templates(shapes: DataFrame) -> DataFrame:
    """Place every path shape of a host in the tree of its templates.

    ``shapes`` has one row per ``host`` and ``shape``. A segment with too many different
    siblings under one parent becomes ``*``. Adds the whole ``template``, ``branch``, the
    template up to its last fixed segment, and ``leaf``, that segment with what follows it.
    """
    parts = F.split("shape", "/")
    steps = shapes.select("host", "shape", F.posexplode(parts).alias("depth", "segment")).withColumn(
        "parent", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    busy = (steps.filter("segment != '*'").groupBy("host", "parent", "segment").agg(F.lit(1).alias("one"))
            .groupBy("host", "parent").agg((F.count("*") > MAX_SIBLINGS).alias("busy")).filter("busy"))
    segment = F.when(F.col("busy"), "*").otherwise(F.col("segment")).alias("segment")
    templates = (steps.join(busy, ["host", "parent"], "left").groupBy("host", "shape")
                 .agg(F.sort_array(F.collect_list(F.struct("depth", segment))).alias("steps"))
                 .withColumn("template", F.transform("steps", lambda x: x["segment"])))
    last = F.array_max(F.transform("template", lambda x, i: F.when(~x.isin("*", ""), i).otherwise(0)))
    return (templates.withColumn("last", last)
            .withColumn("branch", F.array_join(F.slice("template", 1, F.col("last")), "/"))
            .withColumn("leaf", F.array_join(F.slice("template", F.col("last") + 1, F.size("template")), "/"))
            .select("host", "shape", F.array_join("template", "/").alias("template"), "branch", "leaf"))


def path_shape(path: Column) -> Column:
    """The path with ``*`` for segments that hold a digit; what lies below the deepest level is one segment."""
    return F.array_join(F.transform(F.split(path, "/", LEVELS), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)), "/")


def smoothed_share(blocked: Column, n: Column, prior: float | None) -> Column:
    """Blocked share of ``n`` pages, drawn towards ``prior`` the more the fewer they are."""
    return (blocked + PRIOR_PAGES * F.lit(prior).cast("double")) / (n + PRIOR_PAGES)


def template_purity(labelled: DataFrame, prior: float | None) -> DataFrame:
    """Smoothed blocked share of every template seen in ``labelled``.

    ``labelled`` has ``host``, ``branch``, ``leaf``, and ``n`` labelled pages of which
    ``blocked`` are blocked. A leaf whose share does not differ clearly from its siblings'
    is merged with them and takes their pooled share. Shares are smoothed towards
    ``prior``, that of all labelled pages.
    """
    pooled = labelled.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all_n")
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.25) / F.col("all_n")) / F.col("n"))
    alike = F.abs(F.col("blocked") / F.col("n") - share) <= MERGE_ERRORS * error
    shares = labelled.join(pooled, ["host", "branch"]).withColumn("alike", alike)
    merged = shares.filter("alike").groupBy("host", "branch").agg(F.sum("n").alias("merged_n"), F.sum("blocked").alias("merged_blocked"))
    blocked = F.when(F.col("alike"), F.col("merged_blocked")).otherwise(F.col("blocked"))
    n = F.when(F.col("alike"), F.col("merged_n")).otherwise(F.col("n"))
    return shares.join(merged, ["host", "branch"], "left").select(
        "host", "branch", "leaf", smoothed_share(blocked, n, prior).alias("blocked_share"))


def surrounding_purity(templates: DataFrame, prior: float | None) -> DataFrame:
    """Smoothed blocked share for templates without labelled pages: that of the nearest labelled branch.

    ``templates`` has ``host``, ``template``, ``n`` and ``blocked``. Every labelled template counts for all
    branches above it, up to the whole host. A host without labelled pages gives no rows.
    """
    parts = F.split("template", "/")
    above = F.posexplode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("depth", "around")
    known = (templates.filter("n > 0").select("host", "n", "blocked", above).groupBy("host", "depth", "around")
             .agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")))
    return (templates.filter("n = 0").select("host", "template", above).join(known, ["host", "depth", "around"])
            .groupBy("host", "template").agg(F.max(F.struct("depth", "blocked", "n")).alias("near"))
            .select("host", "template", smoothed_share(F.col("near.blocked"), F.col("near.n"), prior).alias("around_share")))


def judge(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Verdict on every page: the longest fitting rule's, else that of its path template.

    Pages that a rule decides are the labelled examples from which the templates of each
    host learn. A template without any takes the share of the nearest branch that has some; on a
    host without any, all pages are allowed. Returns ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``blocked_share`` (NULL on hosts without labelled pages). A NULL URL or
    one without ``://`` has an empty host and path, fits no rule and is allowed. Repeated
    rows are judged alike.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    placed = parsed.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", path_shape(F.col("path")))
    shapes = materialise(placed.groupBy("host", "shape").agg(
        F.count("match").alias("n"), F.count_if(F.col("match.verdict") == "block").alias("blocked")))
    templates = materialise(shapes.join(path_templates(shapes), ["host", "shape"]))
    labelled = (templates.filter("n > 0").groupBy("host", "branch", "leaf")
                .agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")))
    prior = templates.agg(F.sum("blocked") / F.nullif(F.sum("n"), F.lit(0))).first()[0]
    whole = materialise(templates.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")))
    shares = (templates.select("host", "shape", "template", "branch", "leaf")
              .join(template_purity(labelled, prior), ["host", "branch", "leaf"], "left")
              .join(surrounding_purity(whole, prior), ["host", "template"], "left")
              .select("host", "shape", F.coalesce("blocked_share", "around_share").alias("blocked_share")))
    return placed.join(shares, ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("blocked_share") >= REJECT_SHARE, "block").otherwise("allow")).alias("verdict"),
        "blocked_share")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page."""
    return judge(table(spark, data_dir, "pages"))
