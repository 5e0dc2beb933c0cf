"""Find credentials in texts, and tell live-looking ones from examples by who else has them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samovar.llm.columns import whole_text
from samovar.sources.files import materialize

# kind -> (pattern, group that holds the value, least length of the value), in the order in which kinds are listed.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "opaque": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20),
}
BASE = ["assign", "access", "hex"]
# A value seen with more owners than this is a widely copied example.
MAX_LIVE_OWNERS = 2
# So is one in more documents than this, even if all have the same owner.
MAX_LIVE_DOCS = 10
PLACEHOLDER = "<secret>"
# Matches of a text that are placed together: appending to a list copies it, so long lists grow by blocks.
BLOCK = 128

_SPAN = "struct<start:int,rank:int,kind:string,end:int,hash:string>"


def _spans(text: Column, kind: str) -> Column:
    """All leftmost non-overlapping matches of one kind, with code-point positions.

    Spark's functions return what matched but not where; the lengths of the
    pieces between matches, which ``split`` gives, place each match.
    """
    pattern, group, least = PATTERNS[kind]
    rank = list(PATTERNS).index(kind)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast(f"array<{_SPAN}>").alias("spans")

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.sha2(match["value"], 256).alias("hash"))
        return F.struct(end.alias("at"), F.when(
            F.length(match["value"]) >= least, F.concat(state["spans"], F.array(span))
        ).otherwise(state["spans"]).alias("spans"))

    def block(state: Column, matches: Column) -> Column:
        placed = F.aggregate(matches, F.struct(state["at"].alias("at"), none), step)
        # In an array of one, so that a block is placed once though two fields are read from it.
        return F.get(F.transform(F.array(placed), lambda p: F.struct(
            p["at"].alias("at"), F.concat(state["spans"], p["spans"]).alias("spans"))), F.lit(0))

    def place(matches: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK)), lambda at: F.slice(matches, at, F.lit(BLOCK)))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none), block, lambda s: s["spans"])

    return F.when(text.rlike(pattern), F.get(F.transform(F.array(found), place), F.lit(0))).otherwise(
        F.array().cast(f"array<{_SPAN}>"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span by start and kind, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def candidates(docs: DataFrame, owner: str) -> DataFrame:
    """One row per document with its candidate spans, written once for the steps that follow."""
    found = F.concat(*[_spans(F.col("text"), kind) for kind in PATTERNS])
    return materialize(
        docs.select("doc_id", F.col(owner).alias("owner"), whole_text().alias("text"))
        .select("doc_id", "owner", F.xxhash64("text").alias("text_key"), found.alias("spans"))
        .withColumn("row_id", F.monotonically_increasing_id()))


def live_spans(found: DataFrame) -> DataFrame:
    """Spans whose value few owners and few documents have: row_id, doc_id, text_key, span, n_owners and n_docs.

    Values are counted by distinct documents and owners over the whole corpus;
    copies are combined before each shuffle.
    """
    each = found.select("row_id", "doc_id", "text_key", "owner", F.explode("spans").alias("span")).withColumn(
        "hash", F.col("span.hash"))
    spread = (
        each.groupBy("hash", "owner").agg(F.count_distinct(F.struct("doc_id", "text_key")).alias("n"))
        .groupBy("hash").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_docs"))
    )
    live = (F.col("n_owners") <= MAX_LIVE_OWNERS) & (F.col("n_docs") <= MAX_LIVE_DOCS)
    return each.join(spread.where(live), "hash").drop("hash", "owner")


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Report the credentials in every text, with the ownership of their values.

    Three base kinds are always reported: ``assign`` (a password, secret, token
    or key given a value), ``access`` (access-key ids) and ``hex`` (long
    hexadecimal runs).  ``opaque`` strings, which merely look random, are added
    only where at most MAX_LIVE_OWNERS owners and MAX_LIVE_DOCS documents have
    them: a value that many share is an example copied from somewhere, not a
    live credential.

    Returns one row per input row: doc_id, base (array of base spans), spans
    (base and added ones, each with start, end, kind and value hash; positions
    count code points, end exclusive) and n_live (spans whose value few owners
    and documents have).  Null and empty texts have no spans; rows without an owner count as
    one owner; repeated rows stay; other columns are ignored.
    """
    found = candidates(docs, owner)
    added = live_spans(found).groupBy("row_id").agg(
        F.collect_list(F.when(~F.col("span.kind").isin(BASE), F.col("span"))).alias("added"),
        F.count(F.lit(1)).alias("n_live"))
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    none = F.array().cast(f"array<{_SPAN}>")
    return found.join(added, "row_id", "left").select(
        "doc_id", base.alias("base"), F.array_sort(F.concat(base, F.coalesce("added", none))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by the placeholder."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when((s["start"] < state["at"]), state["out"])
            .otherwise(F.concat(state["out"], gap, F.lit(PLACEHOLDER))).alias("out"))

    return F.aggregate(F.array_sort(spans), start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """The documents with every reported credential replaced by ``<secret>``; all other columns stay.

    Only documents that hold a candidate are shuffled, to meet the spans found
    in them; the rest pass through unchanged, null texts included.
    """
    any_kind = F.lit(False)
    for pattern, _, _ in PATTERNS.values():
        any_kind = any_kind | whole_text().rlike(pattern)
    suspects = docs.where(any_kind)
    report = candidates(suspects, owner)
    live = live_spans(report).where(~F.col("span.kind").isin(BASE)).select("doc_id", "text_key", "span")
    base = report.select("doc_id", "text_key", F.explode("spans").alias("span")).where(F.col("span.kind").isin(BASE))
    spans = base.unionByName(live).groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans")).select(
        F.struct("doc_id", "text_key").alias("row_key"), "spans")
    keyed = suspects.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row_key"))
    met = keyed.join(spans, keyed["row_key"].eqNullSafe(spans["row_key"]), "left")
    cleaned = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(_without(F.col("doc.text"), F.col("spans")))
    redacted = met.select(*[cleaned.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
    return docs.where(~any_kind).unionByName(redacted)
