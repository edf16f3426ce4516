"""URL filters by rules, and by trust and distrust spread over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.sources.layers import stored

DAMPING = 0.85
TOLERANCE = 1e-6
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Judge every page by the longest rule that fits, or else by the links of its host.

    Returns the id, host, path, rule (host and path joined, or null), verdict
    and the host's trust and distrust. Trust starts at hosts whose pages rules
    mostly allow and follows links; distrust starts at hosts whose pages rules
    mostly block and runs against links, to those that link there. A host with
    more distrust than trust is blocked, any other, and a page without a host,
    allowed. Null urls have an empty host and path; null pages have no links.
    Repeated rows are judged alike and an empty table gives no rows.
    """
    judged = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    judged = judged.withColumn("by", F.coalesce(*fits, none))
    scores = spread(_seeds(judged), stored(_links(judged), "host-links"))
    return (
        judged.select(id_col, "host", "path", "by").join(scores, "host", "left")
        .select(
            id_col, "host", "path", F.col("by.rule").alias("rule"),
            F.coalesce("by.verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
            F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        )
    )


def _seeds(judged: DataFrame) -> DataFrame:
    """(host, kind) of the hosts on which one verdict of the rules covers most pages."""
    share = lambda verdict: F.count_if(F.col("by.verdict") == verdict) * 2 > F.count("*")
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"))
    return seeds.where("good or bad").select("host", F.when(F.col("good"), "trust").otherwise("distrust").alias("kind"))


def _links(judged: DataFrame) -> DataFrame:
    """(source, target): distinct links between different hosts."""
    hosts = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s>]++)"""), F.lit(1))
    return (
        judged.where("host != ''").select("host", F.explode(F.array_distinct(hosts)).alias("target"))
        .select(F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target"))
        .where("source != target").distinct()
    )


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank from the seeds.

    ``seeds`` has host and kind ("trust" or "distrust"), ``links`` source and
    target. In each round a host keeps its share as a seed and passes the rest
    on in equal parts, until no score changes by more than ``TOLERANCE``. All
    changes together shrink by ``DAMPING`` in each round, so this always ends.
    """
    ways = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next")),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next")),
    )).alias("x")).select("x.*")
    parts = ways.groupBy("kind", "host").agg(F.count("*").alias("parts"))
    ways = stored(ways.join(parts, ["kind", "host"]), "ways")
    start = stored(seeds.select("kind", "host", F.lit(1.0).alias("score")), "seeds")
    scores = start
    while True:
        passed = scores.join(ways, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") / F.col("parts") * DAMPING).alias("score"))
        kept = start.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"))
        new = kept.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        old = scores.select("kind", "host", F.col("score").alias("old"))
        both = stored(new.join(old, ["kind", "host"], "full").select("kind", "host", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("old", F.lit(0.0)).alias("old")), "ranks")
        scores = both.select("kind", "host", "score")
        if (both.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0) <= TOLERANCE:
            break
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))
