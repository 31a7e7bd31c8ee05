"""Allow or block web addresses by rules and, beyond them, by learned path templates.

Each host gets a tree of path templates: a path segment stays literal where it
is common among its siblings and becomes ``*`` where it varies.  Addresses
that a rule decides label the templates they fall under.  Sibling branches
whose blocked shares do not differ significantly are merged, and a template is
blocked when its smoothed blocked share is a half or more.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.session import materialize

#: (verdict, host, path): a rule fits its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit(""))


def path_of(url: Column) -> Column:
    """Text between the host and ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url)))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (verdict, rule) of the longest fitting rule; null where none fits."""
    found = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return F.lit(None).cast("struct<verdict:string,rule:string>") if found is None else found


def add_templates(df: DataFrame, least_share: float = 0.05, least_rows: int = 20) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``path``.

    Level by level, a segment keeps its text if it has ``least_rows`` rows and
    ``least_share`` of the rows below the same parent; otherwise it becomes
    ``*``.  This ends where fewer than ``least_rows`` rows have a segment, so
    that none could keep its text; what is left of them becomes one ``**``.
    """
    df = df.withColumn("_segments", F.filter(F.split("path", "/"), lambda s: s != "")).withColumn("template", F.lit("/"))
    level = 0
    while df.filter(F.size("_segments") > level).limit(least_rows).count() == least_rows:
        df = df.withColumn("_segment", F.get("_segments", F.lit(level)))
        children = df.filter("_segment is not null").groupBy("host", "template", "_segment").agg(F.count("*").alias("_n"))
        # A child with the least share has few enough siblings to be listed per parent.
        parents = children.groupBy("host", "template").agg(F.sum("_n").alias("_all"))
        common = (
            children.filter(F.col("_n") >= least_rows)
            .join(parents, ["host", "template"])
            .filter(F.col("_n") >= least_share * F.col("_all"))
            .select("host", "template", "_segment", F.lit(True).alias("_common"))
        )
        part = F.when(F.col("_segment").isNull(), "").when(F.col("_common"), F.concat("_segment", F.lit("/"))).otherwise("*/")
        df = df.join(common, ["host", "template", "_segment"], "left").withColumn("template", F.concat("template", part))
        df = materialize(df.drop("_common", "_segment"), "templates")  # each level reads its rows twice
        level += 1
    deeper = F.when(F.size("_segments") > level, "**").otherwise("")
    return df.withColumn("template", F.concat("template", deeper)).drop("_segments")


def judge_templates(labelled: DataFrame, prior_rows: float = 10.0, z: float = 1.96) -> DataFrame:
    """One row per (host, template) with ``blocked_share`` and ``template_verdict``.

    ``labelled`` has ``host``, ``template`` and ``blocked`` (true, false, or null
    where no rule decides).  A branch keeps its own share only if it differs
    from its siblings' pooled share by more than ``z`` standard errors;
    otherwise it is merged with them.  Shares are smoothed by ``prior_rows``
    rows at the next wider level: the host, then the same template on all
    hosts, then an even chance.
    """
    counts = labelled.groupBy("host", "template").agg(
        F.count("blocked").alias("n"), F.count(F.when(F.col("blocked"), 1)).alias("b")
    )
    alike = counts.groupBy("template").agg(F.sum("n").alias("like_n"), F.sum("b").alias("like_b"))
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("b").alias("host_b"))
    smooth = lambda b, n, prior: (F.col(b) + prior_rows * prior) / (F.col(n) + prior_rows)  # noise shrinks to the prior
    joined = (
        counts.join(hosts, "host").join(alike, "template")
        .withColumn("like", smooth("like_b", "like_n", 0.5))
        .withColumn("siblings", smooth("host_b", "host_n", F.col("like")))
    )
    error = F.sqrt(F.col("siblings") * (1 - F.col("siblings")) / F.greatest("n", F.lit(1)))
    differs = (F.col("n") > 0) & (F.abs(F.col("b") / F.greatest("n", F.lit(1)) - F.col("siblings")) > z * error)
    share = F.when(differs, smooth("b", "n", F.col("siblings"))).otherwise(F.col("siblings"))
    return joined.select(
        "host", "template", share.alias("blocked_share"), F.when(share >= 0.5, "block").otherwise("allow").alias("template_verdict")
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` of every page.

    A null address, or one without ``://``, has an empty host and path and is
    judged with the other such rows.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    rows = add_templates(ruled)
    judged = judge_templates(rows.select("host", "template", (F.col("_rule.verdict") == "block").alias("blocked")))
    return rows.join(judged, ["host", "template"], "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "template_verdict").alias("verdict"), "template", "blocked_share",
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
