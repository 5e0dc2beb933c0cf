"""GIF links: selection, extraction, page parsing, resolution and reports.

A posted link is resolved by joining to the table of fetched pages instead of
fetching it: the page's latest fetch gives the image when its status is 200.
The page table holds one row per distinct URL after folding fetches; Spark
broadcasts it if its size in bytes allows and otherwise shuffles on ``url``.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.functions import text as T

GIF_HOST = "gifbox.example"
# Report files that a task writes.
REPORTS_PER_TASK = 100


def host_link_pattern(host: str = GIF_HOST) -> str:
    """Regex for an http(s) link to ``host`` with its non-white-space path."""
    return rf"https?://{host.replace('.', r'[.]')}/[^{T.WS}]+"


def link_messages(ingested: DataFrame, host: str = GIF_HOST) -> DataFrame:
    """Messages with an author whose raw content contains ``host`` literally."""
    return ingested.where(
        F.col("author").isNotNull() & F.col("content").contains(host)
    ).select("id", "author", "content")


def first_link(messages: DataFrame, host: str = GIF_HOST) -> DataFrame:
    """The leftmost ``http(s)://host/...`` link in each message, NULL if none."""
    return messages.select("id", "author", F.regexp_substr("content", F.lit(host_link_pattern(host))).alias("link"))


# Lenient HTML scanning, from left to right: comments, script and style elements, and other
# tags.  Each is taken whole, so what looks like a tag inside one of them is none.  Quotes only
# count after an equals sign; other characters are taken in runs, so long tags need no deep recursion.
_MARKUP = (r"""(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"""
           r"""|<[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>""")
_META_TAG = r"(?i)^<meta[\s/>]"
_ATTRIBUTE = r"""(?is)(?<![^\s"'>/=])([^\s"'>/=]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))"""
_REFERENCE = re.compile(r"&(?:#\d+;?|#[xX][\da-fA-F]+;?|[A-Za-z][A-Za-z\d]*(?:;|(?!=)))")


def _attr_value(attributes: tuple[Column, ...], name: str) -> Column:
    """Value of the first attribute ``name`` (any case; quoted either way or bare); NULL when absent."""
    names, *values = attributes
    at = F.array_position(F.transform(names, F.lower), name)
    return F.when(at > 0, F.concat(*[F.get(v, at.cast("int") - 1) for v in values]))


def decode_references(value: str) -> str:
    """Decode all character references of an attribute's value in one pass.

    As in browsers, a name counts only whole, and not without its semicolon
    before an equals sign, so the parameters of an address keep their names.
    """
    def decoded(found: re.Match) -> str:
        reference = found[0]
        return unescape(reference) if reference[1] == "#" else html5.get(reference[1:], reference)

    return _REFERENCE.sub(decoded, value) if "&" in value else value


def og_image(html: Column, prop: str = "og:image") -> Column:
    """``content`` of the first ``<meta>`` whose ``property`` equals ``prop``, decoded."""
    def attributes(tag: Column) -> Column:
        found = tuple(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(i)) for i in (1, 2, 3, 4))
        return F.struct(_attr_value(found, "property").alias("property"), _attr_value(found, "content").alias("content"))

    @F.udf("string", useArrow=True)
    def first_content(metas):
        for meta in metas or []:
            if meta["property"] is not None and decode_references(meta["property"]) == prop:
                return meta["content"] and decode_references(meta["content"])
        return None

    tags = F.filter(F.regexp_extract_all(html, F.lit(_MARKUP), 0), lambda tag: tag.rlike(_META_TAG))
    return first_content(F.transform(tags, attributes))


def page_images(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch ``(url, fetched_at)`` with its status and image URL."""
    return (
        pages.select("url", "fetched_at", "status", og_image(F.col("html")).alias("image_url"))
        .dropDuplicates(["url", "fetched_at"])
    )


def latest_fetch(images: DataFrame) -> DataFrame:
    """Per url, its latest fetch's status and image (NULL image unless status is 200)."""
    last = images.groupBy("url").agg(F.max_by(F.struct("status", "image_url"), "fetched_at").alias("f"))
    return last.select(
        "url",
        F.col("f.status").alias("status"),
        F.col("f.image_url").alias("page_image"),
        F.when(F.col("f.status") == 200, F.col("f.image_url")).alias("image_url"),
    )


def _with_latest(links: DataFrame, images: DataFrame) -> DataFrame:
    pages = latest_fetch(images)
    return links.join(pages, links["link"] == pages["url"], "left")


def resolve(links: DataFrame, images: DataFrame) -> DataFrame:
    """Attach each posted link's image; drop links that do not resolve."""
    return (
        _with_latest(links.where(F.col("link").isNotNull()), images)
        .where(F.col("image_url").isNotNull())
        .select("id", "author", "link", "image_url")
    )


def resolution_stats(links: DataFrame, images: DataFrame) -> DataFrame:
    """Count every posted link by how its resolution ended."""
    joined = _with_latest(links, images)
    outcome = (
        F.when(F.col("link").isNull(), "no_link")
        .when(F.col("url").isNull(), "not_fetched")
        .when(F.col("status").isNull() | (F.col("status") != 200), "bad_status")
        .when(F.col("page_image").isNull(), "no_image")
        .otherwise("resolved")
    )
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("link").alias("n_distinct_links")
    )


def image_counts(resolved: DataFrame) -> DataFrame:
    """Posts per (author, image)."""
    return resolved.groupBy("author", "image_url").agg(F.count(F.lit(1)).alias("n_posts"))


def distinct_images(resolved: DataFrame) -> DataFrame:
    """Distinct images per author."""
    return resolved.groupBy("author").agg(F.count_distinct("image_url").alias("n_images"))


def approx_distinct_images(resolved: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per author; memory per group is fixed by ``rsd``."""
    est = F.approx_count_distinct("image_url", rsd).cast("double")
    return resolved.groupBy("author").agg(F.greatest(est, F.lit(1.0)).alias("n_images_est"))


def top_images(counts: DataFrame, n: int = 20) -> DataFrame:
    """Each author's ``n`` most posted images; a per-group limit pushed before the shuffle."""
    w = Window.partitionBy("author").orderBy(F.col("n_posts").desc(), F.col("image_url").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("author", F.col("rank").cast("int"), "image_url", "n_posts")
    )


def image_tag(url: Column) -> Column:
    """``<img>`` markup for a URL, escaped."""
    return F.concat(F.lit('<img src="'), T.html_escape(url), F.lit('" width="700">'))


def html_reports(top: DataFrame) -> DataFrame:
    """One HTML table per author: a header row, then one row per rank."""
    row = F.struct(
        "rank",
        F.concat(F.lit("<tr><td>"), F.col("n_posts").cast("string"), F.lit("</td><td>"),
                 image_tag(F.col("image_url")), F.lit("</td></tr>")).alias("tr"),
    )
    body = F.array_join(F.transform(F.array_sort(F.collect_list(row)), lambda x: x["tr"]), "\n")
    return top.groupBy("author").agg(
        F.concat(F.lit("<table>\n<tr><th>count</th><th>GIF</th></tr>\n"), body, F.lit("\n</table>")).alias("html")
    )


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write one HTML file per author, in folders named by author.

    Making a file takes far longer than filling it, so tasks are cut by the number of files.
    """
    tasks = 1 + reports.count() // REPORTS_PER_TASK
    reports.repartition(tasks, "author").write.partitionBy("author").text(folder)
