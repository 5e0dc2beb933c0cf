"""Send-time parsing rules."""

import datetime as dt

from pyspark.sql import functions as F

from samovar.functions.timeparse import parse_send_time, shift_hours, utc_hour

UTC = dt.timezone.utc

CASES = [
    ("2024-03-05T14:22:31.123456+00:00", dt.datetime(2024, 3, 5, 14, 22, 31, 123456)),
    ("2024-03-05T14:22:31.123+03:00", dt.datetime(2024, 3, 5, 11, 22, 31, 123000)),
    ("2024-03-05 14:22:31", dt.datetime(2024, 3, 5, 14, 22, 31)),
    ("2024-03-05 14:22:31.5Z", dt.datetime(2024, 3, 5, 14, 22, 31, 500000)),
    ("  2024-03-05T14:22:31-01:30\t", dt.datetime(2024, 3, 5, 15, 52, 31)),
    ("03/05/2024 14:22:31", dt.datetime(2024, 3, 5, 14, 22, 31)),
    ("25/05/2024 14:22", dt.datetime(2024, 5, 25, 14, 22)),
    ("12/31/2024 23:59", dt.datetime(2024, 12, 31, 23, 59)),
    ("02/30/2024 10:00", None),
    ("2023-02-29 10:00:00", None),
    ("2024-03-05 24:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("2024-03-05T14:22:31.1234567", None),
    ("not a date", None),
    ("", None),
    (None, None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = df.select(F.date_format(parse_send_time("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()
    for (raw, want), row in zip(CASES, got):
        expect = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert row.t == expect, raw


def test_moscow_shift_and_hour_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-03-05T22:31:00+00:00",)], "s string")
    shifted = shift_hours(parse_send_time("s"), 3)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(utc_hour(shifted).alias("h"), F.unix_seconds(shifted).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.h == 1
    assert row.u == int(dt.datetime(2024, 3, 6, 1, 31, tzinfo=UTC).timestamp())


def test_white_space_at_either_end_is_trimmed(spark):
    time = "2024-01-02 03:04:05"
    texts = [time, time + "\n", " " + time, time + "Z\t", " " + time + "+00:00 ", "\x1c01/02/2024 03:04:05"]
    rows = spark.createDataFrame([(x,) for x in texts], "raw string").select(F.unix_seconds(parse_send_time("raw")))
    assert [r[0] for r in rows.collect()] == [1704164645] * len(texts)
