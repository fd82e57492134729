"""Vendor daily bar files: from raw text lines to typed bars and a quarantine.

A vendor file ``SYMBOL.csv`` arrives as one row per text line after the
``Date,Close,High,Low,Open,Volume`` header, every cell as text. Files may start
with a ticker line or an empty ``Date`` line, write volume as ``1234.0``, hold
NULL words such as ``nan`` or ``n/a``, restate a day later in the file, or
repeat a line verbatim. Every line is either a header (dropped), a data line
(kept) or a rejected line (quarantined with a reason); nothing is lost
silently.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions import cells
from stockpulse.schemas import BAR_LINES

NUMBER_CELLS = ["close", "high", "low", "open"]
CELL_ORDER = ["date", "close", "high", "low", "open", "volume"]


def symbol_of_file(file_name):
    """``ABCD.A.csv`` -> ``ABCD.A``: the file name without its final ``.csv``."""
    return F.regexp_replace(file_name, r"\.csv$", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each line with ``kind`` (header, data, reject), ``reason`` and values.

    Cells are trimmed once in a first projection and every rule reads the
    trimmed columns, so each cell is scanned a handful of times per line.
    """
    trimmed = lines.select(
        "file_name", "line_no", *CELL_ORDER,
        symbol_of_file(F.col("file_name")).alias("symbol"),
        *[cells.strip(F.col(c)).alias(f"_t_{c}") for c in CELL_ORDER])
    t = {c: F.col(f"_t_{c}") for c in CELL_ORDER}
    numbers_ok = cells.trimmed_whole_ok(t["volume"])
    for name in NUMBER_CELLS:
        numbers_ok = numbers_ok & cells.trimmed_decimal_ok(t[name])
    flagged = trimmed.select(
        "*",
        F.coalesce(F.lower(t["date"]).isin(cells.HEADER_WORDS), F.lit(False)).alias("_header"),
        cells.trimmed_leading_date(t["date"]).alias("day"),
        numbers_ok.alias("_numbers_ok"))
    header, day, ok = F.col("_header"), F.col("day"), F.col("_numbers_ok")
    reason = (F.when(header, F.lit(None).cast("string"))
              .when(day.isNull(), F.lit("bad_date"))
              .when(~ok, F.lit("bad_number")))
    kind = (F.when(header, F.lit("header"))
            .when(day.isNull() | ~ok, F.lit("reject"))
            .otherwise(F.lit("data")))
    return flagged.select(
        "file_name", "line_no", *CELL_ORDER, "symbol",
        kind.alias("kind"), reason.alias("reason"), "day",
        *[cells.trimmed_decimal(t[c]).alias(f"{c}_value") for c in NUMBER_CELLS],
        cells.trimmed_whole(t["volume"]).alias("volume_value"),
    )


def bars_of(classified: DataFrame) -> DataFrame:
    """Typed daily bars with ``line_no``, the line that each was read from.

    Among the accepted lines of one symbol and day the highest line number
    wins (a restated close at the end of a file replaces the earlier one);
    verbatim repeats collapse. The aggregation is map-side combined, so a file
    with many repeated lines does not swamp one task.
    """
    # One max_by per column keyed on the integer line number keeps the
    # aggregation buffer fixed-width, so Spark runs it as a hash aggregate.
    # Lines sharing a line number are verbatim copies, so the picks agree.
    latest = [F.max_by(F.col(f"{c}_value"), F.col("line_no")).alias(c)
              for c in ("open", "high", "low", "close", "volume")]
    return classified.where(F.col("kind") == "data").groupBy("symbol", F.col("day").alias("date")).agg(
        *latest, F.max("line_no").alias("line_no"))


def numbered_bars(lines: DataFrame) -> DataFrame:
    """``bars_of`` raw lines."""
    return bars_of(classify_lines(lines))


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Typed daily bars, one per symbol and date."""
    return numbered_bars(lines).drop("line_no")


def rejects_of(classified: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct rejected line with its reason and text."""
    raw = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in CELL_ORDER])
    return (classified.where(F.col("kind") == "reject").groupBy("file_name", "line_no")
            .agg(F.first("reason").alias("reason"), F.first(raw).alias("raw_line")))


def bar_line_rejects(lines: DataFrame) -> DataFrame:
    """``rejects_of`` raw lines."""
    return rejects_of(classify_lines(lines))


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of vendor ``SYMBOL.csv`` files into the raw-line layout.

    Each file is read whole (one symbol's daily history is bounded by the
    calendar) and cut into records, which keep their place after the header as
    ``line_no``. Cells may be quoted and then hold commas, quotes (doubled) and
    line breaks. Columns are known by their names in the header, whatever their
    order; a file that lacks one fails, and an empty file has no lines.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["value"].to_pylist()):
                found = list(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
                if not found:
                    continue
                header = [cell.strip().lower() for cell in found[0]]
                missing = [c for c in CELL_ORDER if c not in header]
                if missing:
                    raise ValueError(f"{name} lacks the columns {missing}")
                lines = [(n, cells) for n, cells in enumerate(found[1:], 1) if cells]
                places = {c: header.index(c) for c in CELL_ORDER}
                yield pa.record_batch({
                    "file_name": pa.array([name] * len(lines), pa.string()),
                    "line_no": pa.array([n for n, _ in lines], pa.int32()),
                    **{c: pa.array([cells[at] if at < len(cells) else None for _, cells in lines], pa.string())
                       for c, at in places.items()}})

    files = spark.read.option("pathGlobFilter", "*.csv").text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), "value")
    return files.mapInArrow(records, BAR_LINES)
