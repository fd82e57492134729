"""Trade bars saved as one CSV file per symbol."""

from __future__ import annotations

import threading
from datetime import date

import pandas as pd
from stockpulse.plans import market, trades
from stockpulse.sources import bar_files
from tests.conftest import rows_of


def test_files_hold_the_bars_and_replace_earlier_ones(spark, tiny_dir, tmp_path):
    built = trades.build_daily_bars(spark, tiny_dir).toPandas().sort_values("date")
    symbols = sorted(built["symbol"].unique())[:3]
    start, end = date(2025, 11, 1), date(2026, 1, 15)
    built = built[(built["date"] >= start) & (built["date"] < end)]
    (tmp_path / f"{symbols[0]}.csv").write_text("old")
    (tmp_path / "OTHER.csv").write_text("stays")
    report = {r["symbol"]: r for r in rows_of(trades.save_trade_bar_files(
        spark, tiny_dir, [*symbols, symbols[0], " none"], start, end, str(tmp_path)))}
    assert set(report) == {*symbols, " none"}
    assert report[" none"] == {"symbol": " none", "status": "no_data", "bars": 0, "first_date": None, "last_date": None, "volume": 0}
    for symbol in symbols:
        bars, file = built[built["symbol"] == symbol], pd.read_csv(tmp_path / f"{symbol}.csv")
        assert list(file.columns) == ["Date", "Close", "High", "Low", "Open", "Volume"]
        assert list(file["Date"]) == [str(d) for d in bars["date"]]
        assert list(file["Close"]) == list(bars["close"]) and list(file["Volume"]) == list(bars["volume"])
        row = report[symbol]
        assert (row["status"], row["bars"], row["volume"]) == ("saved", len(bars), bars["volume"].sum())
        assert (row["first_date"], row["last_date"]) == (bars["date"].iloc[0], bars["date"].iloc[-1])
    assert (tmp_path / "OTHER.csv").read_text() == "stays"
    assert {f.name for f in tmp_path.glob("*.csv")} == {"OTHER.csv", *(f"{s}.csv" for s in symbols)}

    # A symbol's file doesn't depend on which others are asked for.
    before = (tmp_path / f"{symbols[1]}.csv").read_bytes()
    alone = rows_of(trades.save_trade_bar_files(spark, tiny_dir, [symbols[1]], start, end, str(tmp_path / "alone")))
    assert alone == [report[symbols[1]]] and (tmp_path / "alone" / f"{symbols[1]}.csv").read_bytes() == before


def test_saved_files_can_be_read_back_as_vendor_lines(spark, tiny_dir, tmp_path):
    trades.save_trade_bar_files(spark, tiny_dir, path=str(tmp_path))
    lines = bar_files.read_vendor_csv(spark, str(tmp_path))
    columns = ["symbol", "date", "open", "high", "low", "close", "volume"]
    built = trades.build_daily_bars(spark, tiny_dir).where("date < '2026-03-31'").select(*columns)
    assert rows_of(bar_files.parse_bar_lines(lines).select(*columns), "symbol", "date") == rows_of(built, "symbol", "date")


def test_quarantine_is_written(spark, data_root, tmp_path):
    paths = [str(tmp_path / name) for name in ("bars", "rejects")]
    data_dir = f"{data_root}/sf0.01"
    market.parse_bar_lines(spark, data_dir, paths[0])
    expected = rows_of(market.bar_line_rejects(spark, data_dir, paths[1]), "file_name", "line_no")
    assert expected and all(rows_of(spark.read.parquet(p), "file_name", "line_no") == expected for p in paths)
