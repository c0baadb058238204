"""Customers' stock positions at current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def portfolio_profit(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Position, cost, market value and profit per customer and symbol.

    ``quotes`` has one current price per symbol.  Without one, marketValue and
    profit are null.  Trades that aren't marked as purchases are sales.
    """
    sign = F.when(F.col("purchase"), 1).otherwise(-1)
    shares = F.coalesce(F.col("shares"), F.lit(0)).cast("long")
    money = F.coalesce(F.col("sharePrice") * F.col("shares"), F.lit(0.0))
    positions = trades.groupBy("customerId", "symbol").agg(F.sum(sign * shares).alias("position"), F.sum(sign * money).alias("netCost"))
    value = F.col("position") * F.col("quotePrice")
    return positions.join(quotes.select("symbol", F.col("price").alias("quotePrice")), "symbol", "left").select(
        "customerId", "symbol", "position", "netCost", "quotePrice", value.alias("marketValue"), (value - F.col("netCost")).alias("profit"))
