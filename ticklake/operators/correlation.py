"""Correlation of daily returns between all pairs of symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Symbols in a block; one task holds the returns of two blocks over all days.
BLOCK_SYMBOLS = 256


def daily_returns(trades: DataFrame) -> DataFrame:
    """Log return of each symbol's close over the close of the calendar day before.

    The close is the price of the day's last trade; at one time the larger id
    and then the later venue name counts. Days without a trade on the day
    before, or with a close that is not above 0, have no return.
    """
    closes = trades.groupBy("symbol", "event_date").agg(F.max_by("price", F.struct("exchange_ts_ns", "id", "exchange")).alias("close"))
    before = Window.partitionBy("symbol").orderBy("event_date")
    last_day, last = F.lag("event_date").over(before), F.lag("close").over(before)
    priced = closes.select("symbol", "event_date", "close", F.when(last_day == F.date_sub("event_date", 1), last).alias("last"))
    return priced.where("close > 0 AND last > 0").select("symbol", "event_date", F.log(F.col("close") / F.col("last")).alias("r"))


def correlate(ours: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of one row of returns with each of the rows ``others`` (NaN: no return).

    The correlation is NaN if either side's returns are all equal on the common days.
    """
    common = ~np.isnan(ours) & ~np.isnan(others)
    days = common.sum(1)

    def deviations(returns: np.ndarray) -> np.ndarray:
        mean = np.where(common, returns, 0).sum(1) / np.maximum(days, 1)
        flat = np.where(common, returns, -np.inf).max(1) == np.where(common, returns, np.inf).min(1)
        return np.where(common & ~flat[:, None], returns - mean[:, None], 0)

    x, y = deviations(np.broadcast_to(ours, others.shape)), deviations(others)
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    return days, np.divide((x * y).sum(1), size, out=np.full(len(days), np.nan), where=size > 0)


def _correlate_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """All pairs of a symbol of block ``low`` and one of block ``high``, each pair once."""
    table = rows.pivot(index="symbol", columns="event_date", values="r")
    blocks = rows.drop_duplicates("symbol").set_index("symbol")["block"].reindex(table.index).to_numpy()
    names, returns, out = table.index.to_numpy(), table.to_numpy(dtype=float), []
    low, high = rows["low"].iat[0], rows["high"].iat[0]
    for k in np.flatnonzero(blocks == low):
        with_ = np.flatnonzero(blocks == high)
        with_ = with_[with_ > k] if low == high else with_
        days, found = correlate(returns[k], returns[with_])
        out.append(pd.DataFrame({"a": names[k], "b": names[with_], "days": days, "correlation": found})[days >= 2])
    return pd.concat(out) if out else pd.DataFrame(columns=["a", "b", "days", "correlation"])


def return_correlation(trades: DataFrame, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Correlation of every pair of symbols with returns on at least two common days.

    Symbols are dealt into blocks, and each pair of blocks is one task's work
    on a table of symbols by days. Only daily returns are sent to these tasks,
    never trades.
    """
    returns = daily_returns(trades)
    blocks = returns.select(F.ceil(F.count_distinct("symbol") / block_symbols).cast("int")).scalar()
    dealt = returns.select("*", F.pmod(F.xxhash64("symbol"), F.greatest(blocks, F.lit(1))).cast("int").alias("block"), blocks.alias("blocks"))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = met.select("symbol", "event_date", "r", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .groupBy("low", "high").applyInPandas(_correlate_blocks, "a string, b string, days int, correlation double")
    return pairs.select(F.least("a", "b").alias("symbol_a"), F.greatest("a", "b").alias("symbol_b"), "days",
                        F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"))
