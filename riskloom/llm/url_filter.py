"""Allow or block pages by URL rules, and hosts without a rule by their links.

Trust spreads as personalised PageRank along links from hosts with allowed pages; distrust
spreads against them from hosts with blocked pages, since who links to a bad host is
suspect. A host whose distrust outweighs its trust is blocked. Everything runs
on DataFrame functions; pages are reduced to host links before ranks spread.
"""

from __future__ import annotations

from math import ceil, log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import checkpointed

#: (verdict, host, path): fits the host, its subdomains, and paths that start with the path.
Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) hosts of all links with a host in the pages' html."""
    link = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?(//[^"'\s>]+)"""
    links = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(link), F.lit(1))).alias("link"))
    return links.select(url_parts(F.col("url"))[0].alias("source"), url_parts(F.concat(F.lit("http:"), "link"))[0].alias("target"))


def domain_links(pages: DataFrame) -> DataFrame:
    """(source, target) between every host and the domain above it, in both directions, down to domains of two labels.

    Who runs a domain answers for its hosts. These links also join hosts whose pages link to nobody.
    """
    hosts = pages.select(F.split(url_parts(F.col("url"))[0], r"\.").alias("labels")).distinct().where(F.size("labels") > 2)
    domain = lambda dropped: F.array_join(F.slice("labels", dropped + 1, F.size("labels")), ".")
    pairs = F.transform(F.sequence(F.lit(0), F.size("labels") - 3), lambda i: F.struct(domain(i).alias("low"), domain(i + 1).alias("high")))
    links = hosts.select(F.explode(pairs).alias("l")).select("l.*").distinct()
    return links.select(F.col("low").alias("source"), F.col("high").alias("target")).union(links.select("high", "low"))


def _rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of the longest fitting rule and its verdict; of equally long ones, a block."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, of, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "block", r)):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def spread_ranks(links: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank: (node, rank), off by ``tolerance`` in all at most.

    ``links`` has source, target and share (of the source's rank); ``seeds`` has node and seed, which sum to 1.
    """
    seeds, ranks = checkpointed(seeds), None
    for i in range(ceil(log(tolerance) / log(damping))):
        ranks = seeds.withColumnRenamed("seed", "rank") if ranks is None else ranks
        passed = ranks.join(links.withColumnRenamed("source", "node"), "node").select(F.col("target").alias("node"), (damping * F.col("rank") * F.col("share")).alias("rank"))
        ranks = passed.union(seeds.select("node", (1 - damping) * F.col("seed"))).groupBy("node").agg(F.sum("rank").alias("rank"))
        if i % 4 == 3:
            ranks = checkpointed(ranks)
    return ranks


def judge(pages: DataFrame, links: DataFrame, rules: list[Rule], damping: float = 0.75, tolerance: float = 0.03, threshold: float = 3.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    A rule decides where one fits. Otherwise a host is blocked if its distrust is above ``threshold``
    times its trust; hosts that no rank reaches are allowed, as are null URLs and those
    without ``://``. Repeated pages stay repeated and count as often; empty tables give no rows.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    ruled = parsed.withColumn("found", _rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "found.*")

    counts = links.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))
    forward = counts.select(F.concat(F.lit("+"), "source").alias("source"), F.concat(F.lit("+"), "target").alias("target"), "n")
    backward = counts.select(F.concat(F.lit("-"), "target").alias("source"), F.concat(F.lit("-"), "source").alias("target"), "n")
    both = checkpointed(forward.union(backward))
    shares = checkpointed(both.join(both.groupBy("source").agg(F.sum("n").alias("all")), "source").select("source", "target", (F.col("n") / F.col("all")).alias("share")))

    sign = F.when(F.col("verdict") == "allow", "+").otherwise("-")
    seeds = checkpointed(ruled.where("verdict is not null and host <> ''").groupBy(F.concat(sign, "host").alias("node"), sign.alias("sign")).agg(F.count("*").alias("n")))
    seeds = seeds.join(F.broadcast(seeds.groupBy("sign").agg(F.sum("n").alias("all"))), "sign").select("node", (F.col("n") / F.col("all")).alias("seed"))
    ranks = spread_ranks(shares, seeds, damping, tolerance)
    rank = lambda sign: F.coalesce(F.sum(F.when(F.col("node").startswith(sign), F.col("rank"))), F.lit(0.0))
    hosts = checkpointed(ranks.groupBy(F.expr("substring(node, 2)").alias("host")).agg(rank("+").alias("trust"), rank("-").alias("distrust")))

    judged = ruled.join(hosts, "host", "left")
    own = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "trust", "distrust")
