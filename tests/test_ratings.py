"""Ratings and catalogue preparation against plain Python."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from samovar.plans import books


def norm_isbn(s):
    if s is None:
        return None
    t = re.sub(r'^[\s"]+|[\s"]+$', "", s).replace("-", "").upper()
    return t if re.fullmatch(r"[0-9]{9}[0-9X]", t) else None


def test_clean_ratings_and_audit(spark, data_dir):
    raw = pq.read_table(f"{data_dir}/book_ratings.parquet").to_pylist()
    groups = defaultdict(list)
    outcomes = Counter()
    for r in raw:
        isbn = norm_isbn(r["isbn"])
        if isbn is None:
            outcomes["bad_isbn"] += 1
        elif r["rating"] is None:
            outcomes["missing"] += 1
        elif r["rating"] == 0:
            outcomes["implicit"] += 1
        elif not 1 <= r["rating"] <= 10:
            outcomes["out_of_range"] += 1
        else:
            groups[(r["user_id"], isbn)].append(r["rating"])
    outcomes["kept"] = len(groups)
    outcomes["repeat"] = sum(len(v) - 1 for v in groups.values())
    got = {(r.user_id, r.isbn): (r.rating, r.n_rows) for r in books.clean_ratings(spark, data_dir).collect()}
    assert got == {k: (sum(v) / len(v), len(v)) for k, v in groups.items()}
    audit = {r.outcome: r.n_rows for r in books.rating_cleaning_audit(spark, data_dir).collect()}
    assert audit == {k: v for k, v in outcomes.items() if v}
    assert sum(audit.values()) == len(raw)


def test_clean_books_first_row_wins(spark, data_dir):
    raw = pq.read_table(f"{data_dir}/book_catalog.parquet").to_pylist()
    want = {}
    for r in raw:
        isbn = norm_isbn(r["isbn"])
        if isbn is None or isbn in want:
            continue
        y = r["year"]
        year = int(y) if y is not None and re.fullmatch(r"[0-9]+", y) and 1450 <= int(y) <= 2024 else None
        cat = lambda v: "unknown" if v is None or v.strip() == "" else v.strip()
        want[isbn] = ((r["title"] or "").strip(), cat(r["author"]), cat(r["publisher"]), year)
    got = {r.isbn: (r.title, r.author, r.publisher, r.year) for r in books.clean_books(spark, data_dir).collect()}
    assert got == want


def test_split_is_about_a_fifth_and_stable(spark, data_dir):
    a = books.rating_split(spark, data_dir)
    b = books.clean_ratings(spark, data_dir).repartition(7).select("user_id", "isbn")
    from samovar.operators.ratings import rating_split

    again = {(r.user_id, r.isbn): r.split for r in rating_split(b.withColumn("rating", F.lit(1.0))).collect()}
    first = {(r.user_id, r.isbn): r.split for r in a.collect()}
    assert first == again
    share = sum(v == "test" for v in first.values()) / len(first)
    assert 0.15 < share < 0.25


def test_stats_targets_and_indexes(spark, data_dir):
    clean = books.clean_ratings(spark, data_dir).collect()
    per = defaultdict(list)
    for r in clean:
        per[r.isbn].append(r.rating)
    stats = {r.isbn: (r.mean_rating, r.n_ratings) for r in books.book_rating_stats(spark, data_dir).collect()}
    want = {k: (sum(v) / len(v), len(v)) for k, v in per.items()}
    assert set(stats) == set(want)
    assert all(math.isclose(stats[k][0], want[k][0], rel_tol=1e-12) and stats[k][1] == want[k][1] for k in want)
    means = books.ratings_as_book_means(spark, data_dir).collect()
    assert all(math.isclose(r.rating, stats[r.isbn][0]) for r in means) and len(means) == len(clean)
    cat = {r.isbn: r for r in books.clean_books(spark, data_dir).collect()}
    targets = {r.isbn: r for r in books.books_with_targets(spark, data_dir).collect()}
    assert set(targets) == set(cat) & set(stats)
    idx = books.category_indexes(spark, data_dir).collect()
    for col in ("author", "publisher"):
        counts = Counter(getattr(b, col) for b in cat.values())
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        want = {v: (i, n) for i, (v, n) in enumerate(order)}
        assert {r.value: (r.idx, r.n_books) for r in idx if r.column_name == col} == want


def test_title_tfidf_matches_python(spark, data_dir):
    stops = {r.line.strip().lower() for r in spark.read.parquet(f"{data_dir}/word_lists.parquet").collect()
             if r.list_name == "stop_en"}
    targets = {r.isbn: r.title for r in books.books_with_targets(spark, data_dir).collect()}
    norm = {k: [t for t in re.findall(r"\w{2,}", v.lower()) if t not in stops] for k, v in targets.items()}
    got_norm = {r.isbn: r.title_norm for r in books.normalize_titles(spark, data_dir).collect()}
    assert {k: got_norm[k] for k in norm} == {k: " ".join(v) for k, v in norm.items()}
    total = Counter(t for v in norm.values() for t in v)
    vocab = [t for t, _ in sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))[:1000]]
    index = {t: i for i, t in enumerate(vocab)}
    df = Counter(t for v in norm.values() for t in set(v))
    n = len(norm)
    want = {}
    for k, toks in norm.items():
        tf = Counter(t for t in toks if t in index)
        raw = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        z = math.sqrt(sum(w * w for w in raw.values()))
        for t, w in raw.items():
            want[(k, t)] = (index[t], w / z)
    got = {(r.isbn, r.term): (r.term_index, r.weight) for r in books.title_tfidf(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9) for k in want)


def test_standardized_and_feature_table(spark, data_dir):
    targets = books.books_with_targets(spark, data_dir).collect()
    years = [r.year for r in targets if r.year is not None]
    mean_y = sum(years) / len(years)
    filled = [r.year if r.year is not None else mean_y for r in targets]
    sd_y = math.sqrt(sum((y - mean_y) ** 2 for y in filled) / len(filled))
    z = {r.isbn: r for r in books.standardized_book_features(spark, data_dir).collect()}
    for r, y in zip(targets, filled):
        assert math.isclose(z[r.isbn].year_z, (y - mean_y) / sd_y, abs_tol=1e-9)
    table = books.regression_feature_table(spark, data_dir)
    assert table.count() == len(targets)
    width = books.title_tfidf(spark, data_dir).agg(F.max("term_index")).first()[0] + 1
    assert table.where(F.size("title_vec") != width).count() == 0
    assert table.where("author_idx is null or publisher_idx is null").count() == 0
