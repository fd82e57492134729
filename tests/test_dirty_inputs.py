"""Odd cells and bodies keep their rows, or are quarantined with a reason. Made-up vendor lines and responses."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockpulse.schemas import BAR_LINES
from stockpulse.sources import bar_files, news


def test_volumes_beyond_bigint_are_quarantined(spark):
    volumes = ["99999999999999999999", "9223372036854775807", "12.0", "nan", "1.5"]
    lines = spark.createDataFrame(
        [("AB.csv", i, f"2025-04-{i + 1:02d}", "1", "1", "1", "1", v) for i, v in enumerate(volumes)], BAR_LINES)
    bars = {r["date"].day - 1: r["volume"] for r in bar_files.parse_bar_lines(lines).collect()}
    assert bars == {1: 9223372036854775807, 2: 12, 3: None}
    assert {(r["line_no"], r["reason"]) for r in bar_files.bar_line_rejects(lines).collect()} == {
        (0, "bad_number"), (4, "bad_number")}


def test_bodies_may_begin_with_json_white_space(spark):
    bodies = ['\n[{"id": 1}]', '\t \r\n[{"id": 2}]', '{"error": 1}', None, "[]"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        news.served_count(F.col("body")).alias("n"), F.size(news.served_items(F.col("body"))).alias("items")).collect()
    assert [r["n"] for r in rows] == [1, 1, None, None, 0]
    assert [r["items"] for r in rows[:2]] == [1, 1]
