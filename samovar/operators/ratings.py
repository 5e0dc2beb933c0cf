"""Book ratings and catalogue preparation, statistics and features.

Everything here is relational: normalisation by expressions, folding by
grouped aggregates with map-side partial sums, targets joined back by key.
Global ranks (category codes, id tables) are computed over a distributed sort
with per-partition offsets, never by a window without partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.operators.lexicon import lexicon_words
from samovar.sources.files import shared_dir

MIN_RATING, MAX_RATING = 1, 10
MIN_YEAR, MAX_YEAR = 1450, 2024
ISBN_PATTERN = r"^[0-9]{9}[0-9X]$"
# Double quotes and all white space, which ends at U+3000.
ISBN_EDGES = '"' + "".join(c for c in map(chr, range(0x3001)) if c.isspace())
SPLIT_SEED = 20240101
TEST_PERCENT = 20
VOCABULARY_SIZE = 1000


def normalize_isbn(col: Column | str) -> Column:
    """Trim white space and double quotes, delete hyphens, upper-case; NULL when invalid."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.upper(F.replace(F.btrim(c, F.lit(ISBN_EDGES)), F.lit("-"), F.lit("")))
    return F.when(s.rlike(ISBN_PATTERN), s)


def rating_outcome(ratings: DataFrame) -> DataFrame:
    """Each raw row with ``isbn_n`` and the first failing rule (NULL when it passes)."""
    isbn = normalize_isbn("isbn")
    r = F.col("rating")
    outcome = (
        F.when(isbn.isNull(), "bad_isbn")
        .when(r.isNull(), "missing")
        .when(r == 0, "implicit")
        .when((r < MIN_RATING) | (r > MAX_RATING), "out_of_range")
    )
    return ratings.select("user_id", isbn.alias("isbn_n"), "rating", outcome.alias("outcome"))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Explicit ratings, one row per (user_id, isbn) with the mean rating and row count."""
    passed = rating_outcome(ratings).where(F.col("outcome").isNull())
    return passed.groupBy("user_id", F.col("isbn_n").alias("isbn")).agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n_rows")
    )


def cleaning_audit(ratings: DataFrame) -> DataFrame:
    """Rows per outcome; 'kept' pairs plus their 'repeat' rows account for the passing rows."""
    marked = rating_outcome(ratings)
    failed = marked.where(F.col("outcome").isNotNull()).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = marked.where(F.col("outcome").isNull()).groupBy("user_id", "isbn_n").agg(F.count(F.lit(1)).alias("n"))
    folded = pairs.agg(F.count(F.lit(1)).alias("kept"), (F.sum("n") - F.count(F.lit(1))).alias("repeat"))
    passing = folded.select(
        F.explode(F.array(
            F.struct(F.lit("kept").alias("outcome"), F.col("kept").alias("n_rows")),
            F.struct(F.lit("repeat").alias("outcome"), F.col("repeat").alias("n_rows")),
        )).alias("o")
    ).select("o.outcome", F.col("o.n_rows").cast("long").alias("n_rows"))
    return failed.unionByName(passing).where(F.col("n_rows") > 0)


def clean_books(catalog_with_order: DataFrame) -> DataFrame:
    """One row per normalised isbn (first in table order), trimmed text, valid years."""
    isbn = normalize_isbn("isbn")

    def category(c: str) -> Column:
        t = T.trim_ws(c)
        return F.when(t.isNull() | (t == ""), "unknown").otherwise(t)

    # Leading zeros change no year; what is longer without them lies far outside the range.
    digits = F.regexp_extract("year", r"\A0*([0-9]{1,9})\z", 1)
    year = F.when(digits != "", digits.cast("int"))
    year = F.when((year >= MIN_YEAR) & (year <= MAX_YEAR), year)
    rows = catalog_with_order.select(
        isbn.alias("isbn"),
        F.coalesce(T.trim_ws("title"), F.lit("")).alias("title"),
        category("author").alias("author"),
        category("publisher").alias("publisher"),
        year.cast("int").alias("year"),
        "row_order",
    ).where(F.col("isbn").isNotNull())
    payload = F.struct("title", "author", "publisher", "year")
    return rows.groupBy("isbn").agg(F.min_by(payload, "row_order").alias("b")).select(
        "isbn", "b.title", "b.author", "b.publisher", "b.year"
    )


def normalize_titles(books: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Lower-cased runs of 2+ word characters without stop words, joined by one space."""
    toks = books.select("isbn", T.word_tokens_min2(F.lower("title")).alias("_t"))
    exploded = toks.select("isbn", F.posexplode_outer("_t").alias("pos", "word"))
    stops = stop_words.select("word", F.lit(True).alias("_stop"))
    marked = exploded.join(stops, "word", "left")
    keep = F.col("word").isNotNull() & F.col("_stop").isNull()
    item = F.when(keep, F.struct("pos", "word"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["word"]), " ")
    return marked.groupBy("isbn").agg(text.alias("title_norm"))


def english_stop_words(word_lists: DataFrame) -> DataFrame:
    """Words of the English stop list."""
    return lexicon_words(word_lists.where(F.col("list_name") == "stop_en")).select("word")


def book_stats(clean: DataFrame) -> DataFrame:
    """Mean rating and rater count per isbn."""
    return clean.groupBy("isbn").agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings"))


def ratings_as_means(clean: DataFrame, stats: DataFrame) -> DataFrame:
    """Each rating replaced by its book's mean; the per-book table is joined back by isbn."""
    return clean.join(stats, "isbn").select("user_id", "isbn", F.col("mean_rating").alias("rating"))


def books_with_targets(books: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner match of books and their rating statistics."""
    return books.join(stats, "isbn").select(
        "isbn", "title", "author", "publisher", "year", "n_ratings", F.col("mean_rating").alias("y")
    )


def split_side(*key_cols: str, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """'test' for about ``test_percent``% of keys by a seeded hash, else 'train'.

    The side depends only on the key values and the seed, not on row order or
    partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(100))
    return F.when(bucket < test_percent, "test").otherwise("train")


def rating_split(clean: DataFrame) -> DataFrame:
    """Key columns with the split side of each clean rating."""
    return clean.select("user_id", "isbn", split_side("user_id", "isbn").alias("split"))


def global_index(df: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """0-based position of each row in ``order``, over a distributed sort.

    The sorted table is checkpointed to the shared folder so that partition
    ids and in-partition positions stay fixed; per-partition counts (one row
    per partition) give each partition's offset.
    """
    shared_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("int"))
        .drop("_part", "_mono", "_n", "_first", "_offset")
    )


def category_indexes(books: DataFrame, columns: tuple[str, ...] = ("author", "publisher")) -> DataFrame:
    """Integer codes per category value, most frequent first, then by value."""
    out = None
    for c in columns:
        counts = books.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n_books"))
        ranked = global_index(counts, [F.col("n_books").desc(), F.col("value").asc()]).select(
            F.lit(c).alias("column_name"), "value", "idx", "n_books"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def _term_counts(titles: DataFrame) -> DataFrame:
    """Count of each term in each title; ``titles`` has ``isbn`` and ``title_norm``."""
    terms = titles.select("isbn", F.explode(F.split(F.col("title_norm"), " ")).alias("term"))
    return terms.where(F.col("term") != "").groupBy("isbn", "term").agg(F.count(F.lit(1)).alias("tf"))


def title_vocabulary(titles: DataFrame, vocab_size: int = VOCABULARY_SIZE) -> DataFrame:
    """The most frequent terms of titles: term, term_index (0 is the most frequent) and idf."""
    totals = _term_counts(titles).groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    order = [F.col("total").desc(), F.col("term").asc()]
    idf = F.log(F.lit(1.0 + titles.count()) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return totals.orderBy(*order).limit(vocab_size).select(
        "term", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"), idf.alias("idf"))


def title_tfidf(titles: DataFrame, vocab_size: int = VOCABULARY_SIZE) -> DataFrame:
    """Sparse L2-normalised TF-IDF rows ``(isbn, term, term_index, weight)``.

    The vocabulary has at most ``vocab_size`` rows, so it is broadcast safely.
    """
    vocab = F.broadcast(title_vocabulary(titles, vocab_size))
    raw = _term_counts(titles).join(vocab, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("isbn")))
    return raw.select("isbn", "term", "term_index", (F.col("raw") / norm).alias("weight")).where(
        F.col("weight") != 0
    )


def standardized(books: DataFrame) -> DataFrame:
    """Year (NULL imputed by the mean year) and rating count as population z-scores."""
    stats = books.agg(
        F.avg("year").alias("year_mean"),
        F.avg("n_ratings").alias("n_mean"),
        F.stddev_pop("n_ratings").alias("n_sd"),
    ).first()
    year_mean = stats["year_mean"] if stats["year_mean"] is not None else 0.0
    filled = books.select("isbn", F.coalesce(F.col("year").cast("double"), F.lit(year_mean)).alias("year_f"),
                          F.col("n_ratings").cast("double").alias("n"))
    year_sd, flat_year, flat_n = filled.agg(
        F.stddev_pop("year_f"), F.min("year_f") == F.max("year_f"), F.min("n") == F.max("n")).first()

    def z(c: str, mean: float, sd: float | None, flat: bool | None) -> Column:
        # Rounding can leave a constant column a tiny deviation.
        if flat or not sd or math.isnan(sd):
            return F.lit(0.0)
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    return filled.select(
        "isbn",
        z("year_f", year_mean, year_sd, flat_year).alias("year_z"),
        z("n", stats["n_mean"] or 0.0, stats["n_sd"], flat_n).alias("n_ratings_z"),
    )


def feature_table(targets: DataFrame, tfidf: DataFrame, indexes: DataFrame, z: DataFrame) -> DataFrame:
    """One dense feature row per book with target ``y``."""
    width = tfidf.agg(F.max("term_index")).first()[0]
    width = 0 if width is None else width + 1
    vecs = tfidf.groupBy("isbn").agg(F.map_from_entries(F.collect_list(F.struct("term_index", "weight"))).alias("m"))
    a = indexes.where(F.col("column_name") == "author").select(F.col("value").alias("author"), F.col("idx").alias("author_idx"))
    p = indexes.where(F.col("column_name") == "publisher").select(
        F.col("value").alias("publisher"), F.col("idx").alias("publisher_idx"))
    if width > 0:
        dense = F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda i: F.coalesce(F.try_element_at(F.col("m"), i), F.lit(0.0)),
        )
    else:
        dense = F.array().cast("array<double>")
    return (
        targets.join(vecs, "isbn", "left").join(a, "author", "left").join(p, "publisher", "left").join(z, "isbn")
        .select("isbn", F.col("y").cast("double"), dense.alias("title_vec"),
                F.col("author_idx").cast("int"), F.col("publisher_idx").cast("int"), "year_z", "n_ratings_z")
    )
