"""Joins to benchmark series and dimensions, with size-checked broadcasts.

Benchmark series (one row per fund and trading day) and the sector map (one
row per listed symbol) are small next to the bar and trade tables, but the
sector map grows with the number of listings. Broadcasting is therefore
decided by a measured row count: at or under the limit the side is shipped
to every task and the fact side is never shuffled for the join; above it the
join falls back to a shuffled sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every task as a broadcast side.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      bound: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``bound`` is a known upper bound of ``df``'s rows, such as the row count
    of the input table it is filtered or aggregated from (a Parquet count is
    answered from file metadata). Without it the rows of ``df`` are counted.
    """
    n = bound if bound is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_listing(listings: DataFrame) -> DataFrame:
    """One listing row per symbol: the latest ``updated_at``, ties to larger id."""
    keep = F.max_by(F.struct(*[F.col(c) for c in listings.columns]),
                    F.struct("updated_at", "security_id"))
    return listings.groupBy("symbol").agg(keep.alias("row")).select("row.*")


def sector_lookup(listings: DataFrame, funds: DataFrame,
                  funds_bound: int | None = None) -> DataFrame:
    """Map each listed symbol to its sector fund.

    ``sector_symbol`` is the listing's value trimmed and upper-cased when that
    names a fund of role ``sector``; otherwise (NULL, empty, unknown, market
    fund) it is NULL and ``mapped`` is false.
    """
    sectors = funds.where(F.col("role") == "sector").select(
        F.col("fund_symbol").alias("_fund"))
    latest = latest_listing(listings).select(
        "symbol", F.col("sector_symbol").alias("sector_raw"),
        F.upper(F.trim(F.col("sector_symbol"))).alias("_candidate"))
    joined = latest.join(checked_broadcast(sectors, bound=funds_bound),
                         F.col("_candidate") == F.col("_fund"), "left")
    return joined.select(
        "symbol", "sector_raw", F.col("_fund").alias("sector_symbol"),
        F.col("_fund").isNotNull().alias("mapped"))


def require_mapped(lookup: DataFrame, symbols) -> None:
    """Fail when any explicitly requested symbol has no sector fund."""
    if not symbols:
        return
    wanted = list(symbols)
    hits = (lookup.where(F.col("symbol").isin(wanted) & F.col("mapped"))
            .select("symbol").distinct().collect())
    missing = sorted(set(wanted) - {r["symbol"] for r in hits})
    if missing:
        raise ValueError(f"no sector fund for requested stocks: {missing}")


def market_fund_returns(benchmarks: DataFrame) -> DataFrame:
    """``(date, market_ret)`` of the fund whose role is ``market``.

    The funds table must name exactly one market fund (see ``check_funds``).
    """
    market = benchmarks.where(F.col("role") == "market")
    return market.select("date", F.col("ret").alias("market_ret"))


def check_funds(funds: DataFrame) -> None:
    """Fail unless exactly one fund has the role ``market``."""
    n = funds.where(F.col("role") == "market").select("fund_symbol").distinct().count()
    if n != 1:
        raise ValueError(f"funds must name exactly one market fund, found {n}")


def sector_fund_returns(benchmarks: DataFrame) -> DataFrame:
    """``(sector_symbol, date, sector_ret)`` of every sector fund."""
    return benchmarks.where(F.col("role") == "sector").select(
        F.col("fund_symbol").alias("sector_symbol"), "date",
        F.col("ret").alias("sector_ret"))


def join_market(stock: DataFrame, market: DataFrame, bound: int | None = None) -> DataFrame:
    """Keep stock rows whose date has a market bar; add ``market_ret``."""
    return stock.join(checked_broadcast(market, bound=bound), "date", "inner")


def join_sector(stock: DataFrame, sectors: DataFrame, how: str = "inner",
                bound: int | None = None) -> DataFrame:
    """Attach the stock's own sector fund return on the same date."""
    return stock.join(checked_broadcast(sectors, bound=bound), ["sector_symbol", "date"],
                      how)
