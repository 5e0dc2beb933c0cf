"""Chat members over time: message gaps, display names, channels, keywords and influence.

One member, often a bot, may send a large share of all messages.  Where the order of a
member's messages matters, they are first reduced within chunks of time, and only one
row per chunk meets the member's other chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.functions.timeparse import shift_hours, utc_date, utc_hour
from samovar.operators.messages import MOSCOW_OFFSET_HOURS
from samovar.operators.sessions import DEFAULT_CHUNK_SECONDS, GAP_SECONDS, MICROS
from samovar.sources.files import materialize

TOP_KEYWORDS = 20
# Share of a member's influence that is passed on to the members they mention.
PASSED_ON = 0.85
# Largest relative error of an influence score.
INFLUENCE_ERROR = 1e-5
# Gap lengths are summed up in steps of this many seconds first.
GAP_STEP = 3600


def _chunk(us: str) -> Column:
    return F.floor(F.col(us) / F.lit(DEFAULT_CHUNK_SECONDS * MICROS))


def gap_profile(clean: DataFrame) -> DataFrame:
    """Per length of gap between an author's consecutive messages: how many gaps have it, the
    share that is no longer, and the sessions that this length would give as session gap.

    Messages without an author or time have no gaps and are sessions of their own.
    """
    times = materialize(clean.select("author", F.when(F.col("author").isNotNull(), F.unix_micros("created_at")).alias("us")))
    timed = times.where("us is not null").withColumn("chunk", _chunk("us"))
    seconds = lambda now, before: F.floor((now - before) / F.lit(MICROS)).alias("gap_seconds")
    within = timed.select(seconds(
        F.col("us"), F.lag("us").over(Window.partitionBy("author", "chunk").orderBy("us")))).where("gap_seconds is not null")
    between = timed.groupBy("author", "chunk").agg(F.min("us").alias("first"), F.max("us").alias("last")).select(
        seconds(F.col("first"), F.lag("last").over(Window.partitionBy("author").orderBy("chunk"))))
    alone = times.where("us is null").select(F.lit(None).cast("long").alias("gap_seconds"))
    # A NULL gap stands for a message that starts a session whatever the limit.
    counts = materialize(
        within.unionByName(between).unionByName(alone).groupBy("gap_seconds").agg(F.count(F.lit(1)).alias("n_gaps"))
        .withColumn("step", F.floor(F.col("gap_seconds") / GAP_STEP)))

    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = F.when(F.col("step").isNotNull(), F.col("n"))
    steps = counts.groupBy("step").agg(F.sum("n_gaps").alias("n")).select(
        "step", F.coalesce(F.sum(gaps).over(upto), F.lit(0)).alias("shorter"),
        F.sum(gaps).over(every).alias("all_gaps"), F.sum("n").over(every).alias("n_messages"))
    so_far = F.col("shorter") + F.sum("n_gaps").over(
        Window.partitionBy("step").orderBy("gap_seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.join(steps, "step").withColumn("so_far", so_far).select(
        "gap_seconds", "n_gaps", (F.col("so_far") / F.col("all_gaps")).alias("share_at_most"),
        (F.col("n_messages") - F.col("so_far")).alias("n_sessions"))


def name_periods(ingested: DataFrame) -> DataFrame:
    """The periods in which each author_id wrote under one display name, in time order.

    Messages without a name or time neither start nor end a period.
    """
    rows = ingested.where("author is not null and ts is not null").select(
        "author_id", "author", "ts", "id", F.unix_micros("ts").alias("us")).withColumn("chunk", _chunk("us"))
    changed = lambda w: F.coalesce((F.col("author") != F.lag("author").over(w)).cast("int"), F.lit(1))
    in_chunk = Window.partitionBy("author_id", "chunk").orderBy("us", "id")
    runs = (
        rows.withColumn("new", changed(in_chunk)).withColumn("run", F.sum("new").over(in_chunk))
        .groupBy("author_id", "chunk", "run", "author")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("n_messages")))
    in_time = Window.partitionBy("author_id").orderBy("chunk", "run")
    periods = (
        runs.withColumn("new", changed(in_time)).withColumn("period", F.sum("new").over(in_time).cast("int"))
        .groupBy("author_id", "period", "author")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n_messages").alias("n_messages")))
    last = F.max("period").over(Window.partitionBy("author_id"))
    return periods.select(
        "author_id", "period", "author", "first_seen", "last_seen", "n_messages", (F.col("period") == last).alias("is_current"))


def channel_hours(labelled: DataFrame, channels: DataFrame, min_words: int = 4) -> DataFrame:
    """Sessions of at least ``min_words`` words per channel and hour of day of their last message.

    ``labelled`` has id, session_id, created_at and content; ``channels`` has id and channel.
    A session counts once in each channel that holds one of its messages.
    """
    parts = labelled.select("id", "session_id", "created_at", F.size(T.tokens("content")).alias("n_words")).join(
        channels.select("id", "channel"), "id").groupBy("session_id", "channel").agg(
        F.max("created_at").alias("created_at"), F.sum("n_words").alias("n_words"))
    sessions = parts.groupBy("session_id").agg(
        F.max("created_at").alias("created_at"), F.sum("n_words").alias("n_words"), F.collect_list("channel").alias("channels"))
    kept = sessions.where((F.col("n_words") >= min_words) & F.col("created_at").isNotNull())
    return kept.select(F.explode("channels").alias("channel"), utc_hour("created_at").alias("hour")).groupBy(
        "channel", "hour").agg(F.count(F.lit(1)).alias("sessions"))


def keywords(processed: DataFrame, n: int = TOP_KEYWORDS) -> DataFrame:
    """Each author's ``n`` most characteristic words: uses, weighted by how few authors use the word."""
    uses = materialize(
        processed.where("author is not null").select("author", F.explode(T.tokens("content")).alias("word"))
        .groupBy("author", "word").agg(F.count(F.lit(1)).alias("n_uses")))
    n_authors = uses.select("author").distinct().count()
    users = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n_users")).where(F.col("n_users") < n_authors)
    score = F.round(F.col("n_uses") * F.log(F.lit(float(n_authors)) / F.col("n_users")), 9)
    best = Window.partitionBy("author").orderBy(F.desc("score"), "word")
    return uses.join(users, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= n).select("author", "rank", "word", "n_uses", "score")


def mentioned_ids(mentions: Column) -> Column:
    """The distinct ids in a JSON array of whole numbers; no ids if the text is no such array."""
    ids = F.when(mentions.rlike(r"^\s*\[[\s0-9,-]*\]\s*$"), F.from_json(mentions, "array<bigint>"))
    return F.when(F.forall(ids, lambda x: x.isNotNull()), F.array_distinct(ids)).otherwise(F.array().cast("array<bigint>"))


def influence(messages: DataFrame) -> DataFrame:
    """Rank members by mentions, each weighted by the influence of who mentions them.

    ``messages`` has author_id and mentions.  Every member passes PASSED_ON of their
    score to those they mention, in proportion to the messages that do; members who
    mention nobody else pass it to all alike, and the rest is spread evenly.
    Steps repeat until no score can be further than INFLUENCE_ERROR from the solution.
    """
    found = messages.select("author_id", F.explode_outer(mentioned_ids(F.col("mentions"))).alias("b"))
    counts = materialize(found.groupBy(F.col("author_id").alias("a"), "b").agg(F.count(F.lit(1)).alias("w")))
    edges = counts.where("b is not null and a <> b")
    given = edges.groupBy("a").agg(F.sum("w").alias("given"))
    members = counts.select(F.explode(F.array("a", "b")).alias("member_id")).where("member_id is not null").distinct()
    received = edges.groupBy(F.col("b").alias("member_id")).agg(F.sum("w").alias("n_mentions"))
    state = materialize(
        members.join(received, "member_id", "left").join(given.withColumnRenamed("a", "member_id"), "member_id", "left")
        .select("member_id", F.coalesce("n_mentions", F.lit(0)).alias("n_mentions"), F.col("given").isNull().alias("silent")))
    n, silent = state.agg(F.count(F.lit(1)), F.count_if("silent")).first()
    if not n:
        return state.select("member_id", "n_mentions", F.lit(0.0).alias("score"))
    shares = materialize(edges.join(given, "a").select("a", "b", (F.col("w") / F.col("given")).alias("share")))
    state = state.withColumn("score", F.lit(1.0 / n))
    spare, moved = silent / n, 1.0
    # What is still to move in all later steps is at most this multiple of the last step.
    while moved * PASSED_ON / (1 - PASSED_ON) > INFLUENCE_ERROR * (1 - PASSED_ON) / n:
        got = shares.join(state.select(F.col("member_id").alias("a"), "score"), "a").groupBy(
            F.col("b").alias("member_id")).agg(F.sum(F.col("share") * F.col("score")).alias("got"))
        score = (1 - PASSED_ON) / n + PASSED_ON * (F.coalesce("got", F.lit(0.0)) + spare / n)
        state = materialize(state.withColumnRenamed("score", "before").join(got, "member_id", "left").select(
            "member_id", "n_mentions", "silent", score.alias("score"), F.abs(score - F.col("before")).alias("moved")))
        moved, spare = state.agg(F.sum("moved"), F.coalesce(F.sum(F.when(F.col("silent"), F.col("score"))), F.lit(0.0))).first()
        state = state.drop("moved")
    return state.select("member_id", "n_mentions", "score")


def reply_pairs(ingested: DataFrame, max_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Who answers whom: pairs of members with the number of answers and their mean time.

    A message answers the one directly before it in its channel if another
    member wrote that at most ``max_gap_seconds`` earlier.  Times are cut to
    whole seconds, and messages without a time play no part.  A channel is
    looked through in chunks; only their last messages meet in one task.
    """
    timed = ingested.where("ts is not null").select("channel", "author_id", "id", F.unix_micros("ts").alias("us"))
    timed = timed.withColumn("chunk", _chunk("us"))
    message = F.struct("us", "id", "author_id")
    before = F.lag(message).over(Window.partitionBy("channel", "chunk").orderBy("us", "id"))
    last = timed.groupBy("channel", "chunk").agg(F.max(message).alias("last")).select(
        "channel", "chunk", F.lag("last").over(Window.partitionBy("channel").orderBy("chunk")).alias("carried"))
    pairs = timed.withColumn("before", before).join(last, ["channel", "chunk"]).select(
        "author_id", "us", F.coalesce("before", "carried").alias("before"))
    seconds = F.floor((F.col("us") - F.col("before.us")) / MICROS)
    return pairs.select("author_id", F.col("before.author_id").alias("answered_id"), seconds.alias("seconds")).where(
        (F.col("author_id") != F.col("answered_id")) & (F.col("seconds") <= max_gap_seconds)
    ).groupBy("author_id", "answered_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.avg("seconds").alias("mean_seconds"))


def retention(ingested: DataFrame) -> DataFrame:
    """For the members who first wrote in a month, how many of them write in each later one (Moscow time)."""
    month = F.trunc(utc_date(shift_hours("ts", MOSCOW_OFFSET_HOURS)), "month")
    active = ingested.where("ts is not null").select("author_id", month.alias("month")).distinct()
    cohorts = active.groupBy("author_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_members"))
    since = F.months_between("month", "cohort_month").cast("int")
    return active.join(cohorts, "author_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active")).join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "n_members", "n_active", (F.col("n_active") / F.col("n_members")).alias("share"))
