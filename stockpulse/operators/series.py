"""Per-series window operators over a long ``(symbol, date)`` table.

Every operator partitions by the series key and orders by date, and counts
rows, not calendar days. Consecutive operators on the same key share one
shuffle: Spark's planner sees that the data is already hash-partitioned by
the key and sorts once per window specification.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(key: str = "symbol", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "symbol", order: str = "date") -> WindowSpec:
    """Frame of the row and the ``n - 1`` rows before it."""
    return series_window(key, order).rowsBetween(-(n - 1), Window.currentRow)


def daily_return(close: str = "close", key: str = "symbol",
                 order: str = "date") -> Column:
    """``close / previous close - 1`` over the series' own rows.

    NULL on the first row, when either close is NULL and when the previous
    close is 0 (no infinity). A NULL close is not filled from earlier rows.
    """
    previous = F.lag(F.col(close)).over(series_window(key, order))
    return F.try_divide(F.col(close), previous) - F.lit(1.0)


def with_daily_returns(bars: DataFrame, key: str = "symbol", pad: bool = False,
                       out: str = "ret") -> DataFrame:
    """Add the daily return; ``pad=True`` first carries the last close forward."""
    if pad:
        filled = bars.withColumn(
            "_filled", F.last("close", ignorenulls=True).over(
                series_window(key).rowsBetween(Window.unboundedPreceding,
                                               Window.currentRow)))
        return filled.withColumn(out, daily_return("_filled", key)).drop("_filled")
    return bars.withColumn(out, daily_return("close", key))


def rolling_stats(x: str, y: str, n: int = 30, key: str = "symbol",
                  order: str = "date") -> dict[str, Column]:
    """Trailing ``n``-row sample statistics of two columns.

    Returns ``cov`` (sample covariance), ``var`` (sample variance of ``y``),
    ``corr`` and ``beta`` (``cov / var``). All are NULL unless every one of the
    ``n`` rows has both values; ``corr`` and ``beta`` are NULL when their
    divisor is 0, so a constant series gives NULL rather than an error.
    """
    w = trailing(n, key, order)
    xc, yc = F.col(x), F.col(y)
    complete = F.count(F.when(xc.isNotNull() & yc.isNotNull(), F.lit(1))).over(w)
    full = complete == F.lit(n)
    cov = F.covar_samp(xc, yc).over(w)
    var_x = F.var_samp(xc).over(w)
    var_y = F.var_samp(yc).over(w)
    return {
        "cov": F.when(full, cov),
        "var": F.when(full, var_y),
        "corr": F.when(full, F.try_divide(cov, F.sqrt(var_x * var_y))),
        "beta": F.when(full, F.try_divide(cov, var_y)),
    }


def with_rolling_stats(rows: DataFrame, x: str, y: str, names: dict[str, str], n: int = 30, key: str = "symbol",
                       order: str = "date") -> DataFrame:
    """Add some of ``rolling_stats`` under other names, such as ``{"corr": "corr_30"}``.

    A window function reads its whole frame again for every row. Here it reads a short run
    of rows, and a frame's statistics are put together from the runs that make it up. They
    differ from ``rolling_stats`` by rounding only; a constant series still gives NULL.
    """
    size = max(d for d in range(1, int(n ** 0.5) + 1) if n % d == 0)
    w, count = trailing(size, key, order), n // size
    pair = F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.lit(1))
    run = F.struct(F.count(pair).over(w).alias("n"), F.avg(x).over(w).alias("x"), F.avg(y).over(w).alias("y"),
                   F.var_pop(x).over(w).alias("xx"), F.var_pop(y).over(w).alias("yy"), F.covar_pop(x, y).over(w).alias("xy"))
    runs = [f"_run_{i}" for i in range(count)]
    found = rows.withColumn("_run", run).withColumns(
        {name: F.lag("_run", i * size).over(series_window(key, order)) for i, name in enumerate(runs)})
    total = lambda values: sum(values[1:], values[0])
    # Means are taken from the first run's, so that equal ones leave exactly nothing.
    away = {c: [F.col(f"{r}.{c}") - F.col(f"{runs[0]}.{c}") for r in runs] for c in "xy"}
    spread = lambda a, b: size * (total([F.col(f"{r}.{a}{b}") for r in runs]) + total(
        [i * j for i, j in zip(away[a], away[b])]) - total(away[a]) * total(away[b]) / count) / (n - 1)
    full = total([F.col(f"{r}.n") for r in runs]) == n
    found = found.withColumns({"_xx": spread("x", "x"), "_yy": spread("y", "y"), "_xy": spread("x", "y"), "_full": full})
    stats = {"cov": F.col("_xy"), "var": F.col("_yy"), "corr": F.try_divide("_xy", F.sqrt(F.col("_xx") * F.col("_yy"))),
             "beta": F.try_divide("_xy", "_yy")}
    return found.select(*rows.columns, *[F.when(F.col("_full"), stats[stat]).alias(name) for stat, name in names.items()])


def moving_average(col: str, n: int, key: str = "symbol", order: str = "date") -> Column:
    """Mean of the row and the ``n - 1`` before it, when all ``n`` are non-NULL."""
    w = trailing(n, key, order)
    return F.when(F.count(F.col(col)).over(w) == F.lit(n), F.avg(F.col(col)).over(w))


def cumulative_return(col: str, key: str = "symbol", order: str = "date") -> Column:
    """Compounded return from the first row; a NULL return counts as 0."""
    w = series_window(key, order).rowsBetween(Window.unboundedPreceding,
                                              Window.currentRow)
    return F.product(F.lit(1.0) + F.coalesce(F.col(col), F.lit(0.0))).over(w) - F.lit(1.0)


def lagged(col: str, key: str = "symbol", order: str = "date", k: int = 1) -> Column:
    return F.lag(F.col(col), k).over(series_window(key, order))


def with_lags(df: DataFrame, columns: Sequence[str], key: str = "symbol",
              order: str = "date", suffix: str = "_lag1") -> DataFrame:
    """Previous row's value of each column present; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({f"{c}{suffix}": lagged(c, key, order) for c in present})


def close_rise_label(close: str = "close", key: str = "symbol",
                     order: str = "date") -> Column:
    """1 when the close rose from the previous row (NULL counts as 0), else 0."""
    value = F.coalesce(F.col(close), F.lit(0.0))
    diff = value - F.lag(value).over(series_window(key, order))
    return F.when(diff > 0, F.lit(1)).otherwise(F.lit(0))


def direction_label(ret: str = "ret") -> Column:
    """Same-day direction: 1 when the return is positive, else 0."""
    return F.when(F.col(ret) > 0, F.lit(1)).otherwise(F.lit(0))


def candle_direction(open_: str = "open", close: str = "close") -> Column:
    """``up`` when close >= open, ``down`` when below, NULL if either is NULL."""
    o, c = F.col(open_), F.col(close)
    return F.when(c >= o, F.lit("up")).when(c < o, F.lit("down"))


def row_position(key: str = "symbol", order: str = "date") -> Column:
    """1-based position of a row in its series."""
    return F.row_number().over(series_window(key, order))


def first_rows(df: DataFrame, n: int = 5, key: str = "symbol",
               order: str = "date") -> DataFrame:
    """The ``n`` earliest rows of every series, numbered from 1."""
    return (df.withColumn("row_number", row_position(key, order))
            .where(F.col("row_number") <= n))


def in_date_range(df: DataFrame, start, end, end_inclusive: bool = False,
                  col: str = "date") -> DataFrame:
    """Rows with ``start <= date < end`` (or ``<= end`` when inclusive)."""
    d = F.col(col)
    upper = d <= F.lit(end) if end_inclusive else d < F.lit(end)
    return df.where((d >= F.lit(start)) & upper)


def fill_numeric_nulls(df: DataFrame, value: float = 0.0) -> DataFrame:
    """NULL (and NaN) to ``value`` in every numeric column, types kept."""
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("double", "float", "long", "integer",
                                            "short", "byte")]
    return df.fillna(value, subset=numeric)
