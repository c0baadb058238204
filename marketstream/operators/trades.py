"""Aggregations and projections over stock trades, quotes and the company list.

Everything here is a projection or a grouped aggregate; Spark combines the
aggregates map-side, so a hot symbol or customer never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketstream.functions.money import finite_or_null, round_half_even_2
from marketstream.functions.names import display_name

TICKER_TABLE_TOPIC = "stock-ticker-table"


def _shares() -> Column:
    return F.coalesce(F.col("shares"), F.lit(0)).cast("long")


def share_volumes(trades: DataFrame) -> DataFrame:
    """Symbol, share count and industry of every trade."""
    return trades.select("seq", "symbol", "shares", "industry")


def share_volume_totals(trades: DataFrame) -> DataFrame:
    """Shares per symbol with the industry of its first trade (by seq).

    Also returns ``firstSeq``, the seq of that first trade, used by the
    rankings to pick one symbol among equal volumes.
    """
    return trades.groupBy("symbol").agg(
        F.sum(_shares()).alias("shares"),
        F.min_by("industry", "seq").alias("industry"),
        F.min("seq").alias("firstSeq"))


def reduce_trades(trades: DataFrame) -> DataFrame:
    """Per (customerId, symbol): the first trade by seq, carrying the summed shares."""
    first = F.min_by(F.struct("seq", "sector", "industry", "sharePrice",
                              "transactionTimestamp", "purchase"), "seq")
    return (trades.groupBy("customerId", "symbol")
            .agg(first.alias("_first"), F.sum(_shares()).alias("shares"))
            .select("customerId", "symbol", "_first.seq", "_first.sector", "_first.industry",
                    "shares", "_first.sharePrice", "_first.transactionTimestamp",
                    "_first.purchase"))


def symbol_trade_summary(trades: DataFrame, buy_sector: str) -> DataFrame:
    """Per ticker: summed share prices, shares bought and sold, latest trade time.

    A trade counts as bought when its sector equals ``buy_sector`` ignoring
    case (no trimming); every other trade, null sector included, as sold.
    """
    bought = F.coalesce(F.lower(F.col("sector")) == F.lit(buy_sector.lower()), F.lit(False))
    return (trades.groupBy(F.col("symbol").alias("tickerSymbol"))
            .agg(F.coalesce(F.sum("sharePrice"), F.lit(0.0)).alias("amount"),
                 F.sum(F.when(bought, _shares()).otherwise(F.lit(0).cast("long")))
                 .alias("sharesPurchased"),
                 F.sum(F.when(bought, F.lit(0).cast("long")).otherwise(_shares()))
                 .alias("sharesSold"),
                 F.unix_millis(F.max("transactionTimestamp")).alias("lastUpdatedTime")))


def recent_summaries(summaries: DataFrame, as_of_ms: int, limit_ms: int) -> DataFrame:
    """Summaries with ``as_of - lastUpdatedTime <= limit`` (later updates pass)."""
    return summaries.where(F.lit(as_of_ms) - F.col("lastUpdatedTime") <= F.lit(limit_ms))


def _money() -> Column:
    price, shares = F.col("sharePrice"), F.col("shares")
    return F.when(price.isNull() | shares.isNull(), F.lit(0.0)).otherwise(price * shares)


def with_average_price(totals: DataFrame) -> DataFrame:
    ratio = F.when(F.col("totalShares") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("totalPrice") / F.col("totalShares"))
    return totals.withColumn("averagePrice", finite_or_null(ratio))


def customer_trade_totals(trades: DataFrame) -> DataFrame:
    """Per customer: shares, money traded and the volume-weighted average price."""
    totals = trades.groupBy("customerId").agg(
        F.sum(_shares()).alias("totalShares"), F.sum(_money()).alias("totalPrice"))
    return with_average_price(totals)


def fold_trade_totals(rows: DataFrame) -> DataFrame:
    """Merge rule of per-customer totals: partial totals add up; the average
    price is recomputed from the sums."""
    merged = rows.groupBy("customerId").agg(F.sum("totalShares").alias("totalShares"),
                                            F.sum("totalPrice").alias("totalPrice"))
    return with_average_price(merged)


def merge_trade_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add partial per-customer totals and recompute the average price."""
    cols = ["customerId", "totalShares", "totalPrice"]
    return fold_trade_totals(stored.select(*cols).unionByName(new.select(*cols)))


def distinct_industries(companies: DataFrame) -> DataFrame:
    return companies.select("industry").distinct()


def trade_summary_keys(trades: DataFrame) -> DataFrame:
    return trades.select("seq", "customerId", F.col("symbol").alias("stockTicker"), "industry")


def trade_summary_counts(trades: DataFrame) -> DataFrame:
    """Trades per (customerId, ticker, industry), nulls as their own values."""
    return (trades.groupBy("customerId", F.col("symbol").alias("stockTicker"), "industry")
            .agg(F.count(F.lit(1)).alias("summaryCount")))


def symbol_trade_counts(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))


def latest_quotes(quotes: DataFrame, topic: str = TICKER_TABLE_TOPIC) -> DataFrame:
    """Latest priced quote per symbol by arrival order (seq) on one topic."""
    last = F.max_by(F.struct("price", "quoteTime", "seq"), "seq")
    return (quotes.where((F.col("topic") == F.lit(topic)) & F.col("price").isNotNull())
            .groupBy("symbol").agg(last.alias("_q"))
            .select("symbol", "_q.price", "_q.quoteTime", "_q.seq"))


def ticker_quotes(companies: DataFrame) -> DataFrame:
    """Upper-case symbol and price rounded half-even to two decimals."""
    return companies.select(F.upper("symbol").alias("symbol"),
                            round_half_even_2(F.col("price")).alias("price"))


def company_names(companies: DataFrame) -> DataFrame:
    """Upper-case symbol to company name, one row per listing."""
    return companies.select(F.upper("symbol").alias("symbol"), F.col("name").alias("companyName"))


def member_versions(members: DataFrame) -> DataFrame:
    """Display name of every member version: customerId, updatedAt, customerName."""
    return members.select("customerId", "updatedAt",
                          display_name(F.col("lastName"), F.col("firstName")).alias("customerName"))


def fold_member_names(versions: DataFrame) -> DataFrame:
    """Current name per customer id: the version with the greatest updatedAt,
    a tie going to the greatest display name (also the lookup's merge rule)."""
    return (versions.groupBy("customerId")
            .agg(F.max(F.struct("updatedAt", "customerName")).alias("_v"))
            .select("customerId", "_v.updatedAt", "_v.customerName"))


def member_names(members: DataFrame) -> DataFrame:
    """Current ``last, first`` display name per customer id."""
    return fold_member_names(member_versions(members)).drop("updatedAt")
