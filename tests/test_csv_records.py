"""One CSV file read by many tasks gives the records that Python's csv module finds."""

import csv
import io
import random

import pytest

from samovar.sources.csv_records import csv_records, read_chat_csv
from samovar.sources.tables import CHAT_COLUMNS


@pytest.fixture
def small_splits(spark):
    """Splits of a few hundred bytes and chunks of a few lines, so many records cross their borders."""
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def made_up_rows(n):
    """Rows of a made-up export, with quotes, commas and line breaks inside the text."""
    rng = random.Random(3)
    parts = ["a,b", '"', "\n", "\n\n", "\r\n", " ", "слово", "NA", 'say ""hi""', "x" * 90]
    text = lambda i: "\n" * 2_000 if i == 7 else "".join(rng.choice(parts) for _ in range(rng.randrange(6)))
    return [[i, "general", i % 5, f"name {i % 5}", text(i), "2024-03-05 14:22:31", "[]", "false", "[]"] for i in range(n)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_match_python(spark, small_splits, tmp_path, end):
    want = {}
    for name, n in (("a.csv", 150), ("b.csv", 1), ("c.csv", 40)):
        out = io.StringIO()
        csv.writer(out, lineterminator=end).writerows([CHAT_COLUMNS, *made_up_rows(n)])
        (tmp_path / name).write_bytes(out.getvalue().encode())
        want[name] = [row for row in csv.reader(io.StringIO(out.getvalue(), newline=""))]
    (tmp_path / "d.csv").write_bytes(b"")
    records = csv_records(spark, str(tmp_path))
    assert records.select("place.file", "place.split").distinct().count() > 20
    got = {}
    for r in records.orderBy("place").collect():
        got.setdefault(r["place"]["file"].rsplit("/", 1)[1], []).append(next(csv.reader(io.StringIO(r["text"], newline=""))))
    assert got == want

    rows = read_chat_csv(spark, str(tmp_path), na_values=["NA"]).orderBy("row_order").collect()
    typed = [(int(r[0]), r[4] or None) for name in want for r in want[name][1:]]
    assert [(r["id"], r["content"] or None) for r in rows] == [(i, None if c == "NA" else c) for i, c in typed]
    assert all(r["pinned"] is False and r["author_id"] == r["id"] % 5 for r in rows)


def test_empty_fields(spark, tmp_path):
    (tmp_path / "x.csv").write_text(",".join(CHAT_COLUMNS) + '\n1,c,2,,"",t,[],true,[]\n\n2,c,2,"a",,t,[],true,[]\n')
    rows = read_chat_csv(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r["author"], r["content"]) for r in rows] == [(None, ""), ("a", None)]
