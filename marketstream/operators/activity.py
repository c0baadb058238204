"""Clicks and trades of a symbol side by side, per UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketstream.functions.time import utc_hour


def _tagged(clicks: DataFrame, trades: DataFrame) -> DataFrame:
    c = clicks.select("symbol", utc_hour(F.col("timestamp")).alias("hour"),
                      F.col("seq").alias("clickSeq"), F.lit(None).cast("long").alias("tradeSeq"),
                      F.lit(None).cast("int").alias("shares"))
    t = trades.select("symbol", utc_hour(F.col("transactionTimestamp")).alias("hour"),
                      F.lit(None).cast("long").alias("clickSeq"), F.col("seq").alias("tradeSeq"),
                      "shares")
    return c.unionByName(t)


def cogroup_clicks_trades(clicks: DataFrame, trades: DataFrame) -> DataFrame:
    """Per (symbol, hour): ascending seq lists of its clicks and of its trades."""
    return (_tagged(clicks, trades).groupBy("symbol", "hour")
            .agg(F.sort_array(F.collect_list("clickSeq")).alias("clickSeqs"),
                 F.sort_array(F.collect_list("tradeSeq")).alias("tradeSeqs")))


def click_trade_activity(clicks: DataFrame, trades: DataFrame) -> DataFrame:
    """Per (symbol, hour): clicks, trades and shares traded."""
    return (_tagged(clicks, trades).groupBy("symbol", "hour")
            .agg(F.count("clickSeq").alias("clicks"),
                 F.count("tradeSeq").alias("trades"),
                 F.coalesce(F.sum(F.col("shares").cast("long")), F.lit(0).cast("long"))
                 .alias("shares")))
