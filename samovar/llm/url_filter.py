"""Allow and block lists for web addresses, looked up through a blocked Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samovar.llm.bloom import block_count, blocked_bloom, may_contain
from samovar.llm.columns import fold_ascii


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of an address.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; the path follows it up to ``?`` or ``#``.  Both are
    empty where the address is null or has no ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (
        fold_ascii(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)),
        F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Decide every page's address by the longest listed rule that fits it.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the address's path starts with the rule's path.  Returns
    page_id, host, path, rule (host and path joined, null if none fits) and
    verdict (the rule's, else ``default``: not listed).  Null and malformed addresses fit
    no rule; repeated rows stay; other columns are ignored.

    Each distinct address is expanded to the rule keys that could fit it (its
    parent domains, cut at the path lengths that occur in the list).  The Bloom
    filter drops the keys that are surely not listed, and a join on the keys
    left removes false positives, so the list may be as long as the pages.
    """
    parts = url_parts(F.col("url"))
    listed = rules.select(
        F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("cut")).dropDuplicates(["key"])
    stats = listed.agg(F.count(F.lit(1)).alias("n"), F.collect_set("cut").alias("cuts")).first()
    blocks = block_count(stats["n"])
    labels = F.split("host", r"\.", -1)
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.array(*[F.lit(c) for c in sorted(stats["cuts"])]).cast("array<int>"),
                    lambda c: c <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(
        cuts, lambda c: F.concat(d, F.substring(F.col("path"), F.lit(1), c)))))
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct().select(
        "url", parts[0].alias("host"), parts[1].alias("path"))
    bloom = blocked_bloom(listed, blocks)
    possible = urls.select("url", F.explode(keys).alias("key")).where(
        may_contain(bloom.scalar(), F.col("key"), blocks))
    best = possible.join(listed, "key").groupBy("url").agg(
        F.max_by(F.struct("key", "verdict"), F.length("key")).alias("best"))
    return pages.select("page_id", "url", parts[0].alias("host"), parts[1].alias("path")).join(
        best, "url", "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
