"""Streaming word counts, daily merges and the quality report on small built inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from linework.functions.time import utc_date
from linework.plans import quality
from tests.conftest import duck

T0 = dt.datetime(2026, 9, 1, 10, 0, 0)


def corpus_rows(spark):
    # Made-up corpus lines, with a re-delivered copy, a NULL line and a late writer.
    rows = [
        (1, "f", 1, "a b a", T0, T0),
        (2, "f", 2, "b, c!", T0, T0 + dt.timedelta(hours=1)),
        (2, "f", 2, "b, c!", T0, T0 + dt.timedelta(hours=1)),
        (3, "g", 1, None, T0, T0 + dt.timedelta(days=1)),
        (4, "g", 2, "a", T0 - dt.timedelta(days=3), T0 + dt.timedelta(days=2)),
        (5, "g", 3, "c c", T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, hours=1)),
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no int, line string, written_at timestamp, loaded_at timestamp"
    )


WANT = {"a": 3, "b": 2, "c": 3}


def land(df, folder, parts):
    for p in parts:
        df.where(p).write.mode("append").parquet(folder)


def test_quality_report(spark, odd):
    got = {r.table_name: r for r in quality.line_quality_report(spark, odd).collect()}
    assert set(got) == set(quality.FIRST_COLUMN)
    for name, key in quality.FIRST_COLUMN.items():
        _, rows = duck(odd, f"SELECT count(*), count(*) - count(DISTINCT {key}) FROM {name}")
        assert (got[name].n_rows, got[name].n_repeated) == rows[0]
    _, rows = duck(odd, "SELECT count(*) FILTER (WHERE file_name NOT IN ('R', 'S')), count(*) FILTER (WHERE line IS NULL) FROM loan_lines")
    assert (got["loan_lines"].n_ignored, got["loan_lines"].n_null) == rows[0]
    assert got["corpus_lines"].n_malformed == 0 and got["basket_lines"].n_malformed == 0
    _, rows = duck(odd, "SELECT count(*) FROM road_lines WHERE NOT regexp_full_match(trim(line, ' ' || chr(9)), '[0-9]+[ \\t]+[0-9]+')")
    assert got["road_lines"].n_malformed == rows[0][0]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 9, 1, 3, 0),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(utc_date(F.col("ts")).alias("d")).first()
        assert row.d == dt.date(2026, 9, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
