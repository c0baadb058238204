"""Open, high, low and close price, volume and average price per symbol and interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BAR = ["symbol", "barStart"]


def partial_bars(trades: DataFrame, width_seconds: int) -> DataFrame:
    """Bars of these trades in a form that :func:`merge_bars` can add to other ones.

    Only trades with a finite price count.  Bars start at whole multiples of the
    width since 1970 and don't hold their end.
    """
    price = F.col("sharePrice")
    time, width = F.unix_micros("transactionTimestamp"), F.lit(width_seconds * 1_000_000)
    shares = F.coalesce(F.col("shares"), F.lit(0)).cast("long")
    trade = F.struct("transactionTimestamp", "seq", price.alias("price"))
    return merge_bars(trades.where(price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))).select(
        "symbol", F.timestamp_micros(time - F.pmod(time, width)).alias("barStart"),
        trade.alias("first"), trade.alias("last"), price.alias("high"), price.alias("low"),
        F.lit(1).cast("long").alias("trades"), shares.alias("volume"), (price * shares).alias("value")))


def merge_bars(rows: DataFrame) -> DataFrame:
    """One partial bar per symbol and interval.  The order of merging doesn't
    matter, as the first and last trade are known by time, then seq."""
    return rows.groupBy(*BAR).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume"), F.sum("value").alias("value"))


def finished_bars(partial: DataFrame) -> DataFrame:
    """Bars as charts need them; averagePrice is null without volume."""
    return partial.select(*BAR, F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "trades", "volume",
                          F.when(F.col("volume") != 0, F.col("value") / F.col("volume")).alias("averagePrice"))
