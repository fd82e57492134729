"""Vendor bar lines: headers, NULL words, number rules, restated and repeated lines."""

from __future__ import annotations

import datetime as dt

import pytest

from stockpulse.operators import series
from stockpulse.schemas import BAR_LINES
from stockpulse.sources import bar_files
from tests.conftest import rows_of


def lines(spark, rows):
    return spark.createDataFrame(rows, BAR_LINES)


def test_ticker_row_dropped_and_returns(spark):
    # The three-line file of the original unit test, with its ticker line.
    raw = lines(spark, [
        ("AAPL.csv", 1, "Ticker", "AAPL", "AAPL", "AAPL", "AAPL", "AAPL"),
        ("AAPL.csv", 2, "2020-01-01", "100", "101", "99", "100", "1000"),
        ("AAPL.csv", 3, "2020-01-02", "110", "111", "109", "105", "1200"),
        ("AAPL.csv", 4, "2020-01-03", "121", "122", "120", "115", "1500"),
    ])
    bars = series.with_daily_returns(bar_files.parse_bar_lines(raw))
    got = rows_of(bars, "date")
    assert len(got) == 3
    assert got[0]["ret"] is None
    assert round(got[1]["ret"], 2) == 0.10
    assert round(got[2]["ret"], 2) == 0.10
    assert got[0]["symbol"] == "AAPL" and got[0]["volume"] == 1000


def test_header_words_null_words_and_numbers(spark):
    raw = lines(spark, [
        ("AB.A.csv", 1, " ticker ", "AB.A", "AB.A", "AB.A", "AB.A", "AB.A"),
        ("AB.A.csv", 2, "Date", "", "", "", "", ""),
        ("AB.A.csv", 3, "Price", "x", "x", "x", "x", "x"),
        ("AB.A.csv", 4, "2025-04-01 00:00:00", " 10.5 ", "nan", "N/A", "none", "1234.0"),
        ("AB.A.csv", 5, "2025-04-02", "NaN", "11", "9", "10", "null"),
        ("AB.A.csv", 6, "2025-04-03", "--", "11", "9", "10", "5"),
        ("AB.A.csv", 7, "2025-0", "10", "11", "9", "10", "5"),
        ("AB.A.csv", 8, "2025-04-04", "10", "11", "9", "10", "5.5"),
        ("AB.A.csv", 9, "2025-02-30", "10", "11", "9", "10", "5"),
        ("AB.A.csv", 10, None, "10", "11", "9", "10", "5"),
        ("AB.A.csv", 11, "2025-04-07", "#VALUE!", "11", "9", "10", "5"),
        ("AB.A.csv", 12, "2025-04-08", "0.0", "", "NA", "None", ""),
    ])
    bars = rows_of(bar_files.parse_bar_lines(raw), "date")
    assert [b["date"] for b in bars] == [dt.date(2025, 4, 1), dt.date(2025, 4, 2),
                                         dt.date(2025, 4, 8)]
    first = bars[0]
    assert (first["symbol"], first["close"], first["high"], first["low"], first["open"],
            first["volume"]) == ("AB.A", 10.5, None, None, None, 1234)
    assert bars[1]["close"] is None and bars[1]["volume"] is None
    assert bars[2]["close"] == 0.0
    rejects = {r["line_no"]: r for r in rows_of(bar_files.bar_line_rejects(raw))}
    assert {k: v["reason"] for k, v in rejects.items()} == {
        6: "bad_number", 7: "bad_date", 8: "bad_number", 9: "bad_date", 10: "bad_date",
        11: "bad_number"}
    assert rejects[6]["raw_line"] == "2025-04-03,--,11,9,10,5"
    assert rejects[10]["raw_line"] == ",10,11,9,10,5"


def test_restated_day_and_repeated_lines(spark):
    raw = lines(spark, [
        ("X.csv", 1, "2025-04-01", "10", "11", "9", "10", "5"),
        ("X.csv", 2, "2025-04-02", "11", "12", "10", "11", "6"),
        ("X.csv", 2, "2025-04-02", "11", "12", "10", "11", "6"),
        ("X.csv", 3, "2025-04-01", "10.7", "11", "9", "10", "5"),
    ])
    bars = rows_of(bar_files.parse_bar_lines(raw), "date")
    assert [b["close"] for b in bars] == [10.7, 11.0]
    assert bar_files.bar_line_rejects(raw).count() == 0


def test_reverse_ordered_file_gives_date_ordered_returns(spark):
    raw = lines(spark, [
        ("R.csv", 1, "2025-04-03", "121", "1", "1", "1", "1"),
        ("R.csv", 2, "2025-04-02", "110", "1", "1", "1", "1"),
        ("R.csv", 3, "2025-04-01", "100", "1", "1", "1", "1"),
    ])
    got = rows_of(series.with_daily_returns(bar_files.parse_bar_lines(raw)), "date")
    assert got[0]["ret"] is None and abs(got[2]["ret"] - 0.1) < 1e-12


def test_vendor_csv_folder_binds_columns_by_name(spark, tmp_path):
    (tmp_path / "AAA.csv").write_text(
        "Date,Close,High,Low,Open,Volume\n"
        "Ticker,AAA,AAA,AAA,AAA,AAA\n"
        "2025-04-01,10,11,9,10,100\n")
    # A reordered file without a ticker line.
    (tmp_path / "BBB.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n"
        "2025-04-01,20,22,19,21,200\n")
    raw = bar_files.read_vendor_csv(spark, str(tmp_path))
    bars = {b["symbol"]: b for b in rows_of(bar_files.parse_bar_lines(raw))}
    assert bars["AAA"]["close"] == 10.0
    assert (bars["BBB"]["open"], bars["BBB"]["close"]) == (20.0, 21.0)


def test_vendor_csv_cells_may_hold_commas_quotes_and_line_breaks(spark, tmp_path):
    # Made-up cells; the quoted date is still read, the others are quarantined whole.
    (tmp_path / "AB.A.csv").write_text(
        "\ufeffVolume,Date,Close,High,Low,Open\r\n"
        '5,"2025-04-01",1,1,1,1\r\n'
        '5,2025-04-02,"1,5",1,1,1\r\n'
        '5,2025-04-03,"a ""b""\nc",1,1,1\r\n'
        "6,2025-04-01,2,1,1,1\r\n", newline="")
    (tmp_path / "EMPTY.csv").write_text("")
    (tmp_path / "HEADER.csv").write_text("Date,Close,High,Low,Open,Volume\n")
    raw = bar_files.read_vendor_csv(spark, str(tmp_path))
    assert [(b["symbol"], b["close"], b["volume"]) for b in rows_of(bar_files.parse_bar_lines(raw))] == [("AB.A", 2.0, 6)]
    assert [tuple(r.values()) for r in rows_of(bar_files.bar_line_rejects(raw), "line_no")] == [
        ("AB.A.csv", 2, "bad_number", "2025-04-02,1,5,1,1,1,5"),
        ("AB.A.csv", 3, "bad_number", '2025-04-03,a "b"\nc,1,1,1,5')]


def test_vendor_csv_missing_column_fails(spark, tmp_path):
    (tmp_path / "CCC.csv").write_text("Date,Close,High,Low,Open\n2025-04-01,1,1,1,1\n")
    raw = bar_files.read_vendor_csv(spark, str(tmp_path))
    with pytest.raises(Exception):
        raw.collect()
