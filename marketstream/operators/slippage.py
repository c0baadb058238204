"""Gap between each trade's price and its symbol's quote at that time.

Trades and quotes of a symbol are merged in time order, cut into hours so that
a busy symbol is spread over many tasks.  A trade before the first quote of its
hour takes the last one of the hours before, from a table with one row per
symbol and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketstream.operators.trades import TICKER_TABLE_TOPIC

SLICE_SECONDS = 3600


def quote_trade_slippage(trades: DataFrame, quotes: DataFrame, topic: str = TICKER_TABLE_TOPIC,
                         slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every trade with the latest priced quote of ``topic`` at or before it.

    Of quotes at the same time the one with the greatest seq counts.  Quote
    columns and ``gap`` (share price minus quote price) are null for trades
    without such a quote, symbol or time.
    """
    def sliced(df: DataFrame, time: str) -> DataFrame:
        return df.withColumn("_time", F.col(time)) \
            .withColumn("_slice", F.floor(F.unix_seconds("_time") / F.lit(slice_seconds)))

    columns = ["seq", "symbol", "transactionTimestamp", "sharePrice"]
    matchable = F.col("symbol").isNotNull() & F.col("transactionTimestamp").isNotNull()
    wanted = sliced(trades.select(*columns).where(matchable), "transactionTimestamp")
    offered = sliced(quotes.where((F.col("topic") == F.lit(topic)) & F.col("price").isNotNull()
                                  & F.col("symbol").isNotNull() & F.col("quoteTime").isNotNull()), "quoteTime") \
        .select("symbol", "_time", "_slice", F.struct("quoteTime", F.col("seq").alias("quoteSeq"),
                                                      F.col("price").alias("quotePrice")).alias("_quote"))
    events = wanted.withColumn("_trade", F.lit(True)).unionByName(offered, allowMissingColumns=True)

    # At equal times quotes come first, as their _trade is null.
    so_far = Window.partitionBy("symbol", "_slice").orderBy("_time", "_trade", "_quote") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = events.withColumn("_inside", F.last("_quote", ignorenulls=True).over(so_far)).where("_trade")
    earlier = Window.partitionBy("symbol").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("symbol", "_slice").agg(F.max("_quote").alias("_last")) \
        .select("symbol", "_slice", F.max("_last").over(earlier).alias("_before"))
    matched = inside.join(before, ["symbol", "_slice"]) \
        .select(*columns, F.coalesce("_inside", "_before").alias("_quote")).select(*columns, "_quote.*")
    rows = matched.unionByName(trades.select(*columns).where(~matchable), allowMissingColumns=True)
    return rows.select(*columns, "quoteSeq", "quoteTime", "quotePrice",
                       (F.col("sharePrice") - F.col("quotePrice")).alias("gap"))
