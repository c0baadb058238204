"""Batch jobs over stock trades, quotes, clicks, beer sales and lookup feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from marketstream.operators import (activity, beer, enrichment, gains, portfolio, price_bars as bars, ranking, risk, rolling,
                                    sessions, slippage, trades as ops)
from marketstream.sources.tables import read_table

# Sector whose trades the standard ticker summary counts as bought.  The
# summary's rule compares the sector, not the purchase flag; pass another
# sector to count a different one.
DEFAULT_BUY_SECTOR = "Energy"
# Look-back of the recent-summaries report: ten minutes.
RECENT_LIMIT_MS = 10 * 60 * 1000
# End of the reported trading week, 2026-03-09 00:00 UTC.
REPORT_END = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
REPORT_END_MS = 1_773_014_400_000
BAR_SECONDS = 3600


def _t(spark: SparkSession, base: str, name: str = "stock_trades") -> DataFrame:
    return read_table(spark, base, name)


def share_volumes(spark, base):
    return ops.share_volumes(_t(spark, base))


def share_volume_totals(spark, base):
    return ops.share_volume_totals(_t(spark, base)).drop("firstSeq")


def reduce_trades(spark, base):
    return ops.reduce_trades(_t(spark, base))


def symbol_trade_summary(spark, base, buy_sector: str = DEFAULT_BUY_SECTOR):
    return ops.symbol_trade_summary(_t(spark, base), buy_sector)


def recent_summaries(spark, base, as_of_ms: int = REPORT_END_MS,
                     limit_ms: int = RECENT_LIMIT_MS, buy_sector: str = DEFAULT_BUY_SECTOR):
    """Summaries updated within ``limit_ms`` before ``as_of_ms``."""
    return ops.recent_summaries(ops.symbol_trade_summary(_t(spark, base), buy_sector), as_of_ms, limit_ms)


def portfolio_profit(spark, base):
    """Profit or loss of every customer's positions at the latest quotes."""
    return portfolio.portfolio_profit(_t(spark, base), ops.latest_quotes(_t(spark, base, "quote_feed")))


def realized_gains(spark, base):
    """Profit of every sale by the purchases that it came from, first in, first out."""
    return gains.realized_gains(_t(spark, base))


def portfolio_risk(spark, base, as_of: dt.datetime = REPORT_END):
    """Market value of every customer's positions and what they could lose within an hour."""
    return risk.portfolio_risk(_t(spark, base), as_of)


def price_bars(spark, base, width_seconds: int = BAR_SECONDS):
    """Open, high, low and close price, volume and average price per symbol and interval."""
    return bars.finished_bars(bars.partial_bars(_t(spark, base), width_seconds))


def customer_trade_totals(spark, base):
    return ops.customer_trade_totals(_t(spark, base))


def distinct_industries(spark, base):
    return ops.distinct_industries(_t(spark, base, "listed_companies"))


def trade_summary_keys(spark, base):
    return ops.trade_summary_keys(_t(spark, base))


def trade_summary_counts(spark, base):
    return ops.trade_summary_counts(_t(spark, base))


def symbol_trade_counts(spark, base):
    return ops.symbol_trade_counts(_t(spark, base))


def latest_quotes(spark, base, topic: str = ops.TICKER_TABLE_TOPIC):
    return ops.latest_quotes(_t(spark, base, "quote_feed"), topic)


def quote_trade_slippage(spark, base, topic: str = ops.TICKER_TABLE_TOPIC):
    return slippage.quote_trade_slippage(_t(spark, base), _t(spark, base, "quote_feed"), topic)


def ticker_quotes(spark, base):
    return ops.ticker_quotes(_t(spark, base, "listed_companies"))


def company_names(spark, base):
    return ops.company_names(_t(spark, base, "listed_companies"))


def member_names(spark, base):
    return ops.member_names(_t(spark, base, "members"))


def rolling_performance(spark, base):
    return rolling.rolling_performance(_t(spark, base))


def rolling_averages(spark, base):
    return rolling_performance(spark, base).select(
        "seq", "symbol", "currentPrice", "currentShareVolume",
        "currentAveragePrice", "currentAverageVolume")


def rolling_differentials(spark, base):
    return rolling_performance(spark, base).select(
        "seq", "symbol", "priceDifferential", "shareDifferential")


def top_share_volumes(spark, base, n: int = 5):
    return ranking.top_share_volumes(ops.share_volume_totals(_t(spark, base)), n)


def top_share_volumes_overall(spark, base, n: int = 5):
    return ranking.top_share_volumes_overall(ops.share_volume_totals(_t(spark, base)), n)


def enrich_trade_summaries(spark, base):
    return enrichment.with_names(ops.trade_summary_counts(_t(spark, base)),
                                 member_names(spark, base), company_names(spark, base))


def industry_news_join(spark, base):
    return enrichment.with_news(ops.trade_summary_counts(_t(spark, base)),
                                _t(spark, base, "news_feed"))


def industry_leaders_with_news(spark, base, n: int = 5):
    return enrichment.with_news(top_share_volumes(spark, base, n), _t(spark, base, "news_feed"))


def named_customer_portfolios(spark, base):
    totals = ops.customer_trade_totals(_t(spark, base))
    return totals.join(member_names(spark, base), "customerId", "left").select(
        "customerId", "customerName", "totalShares", "totalPrice", "averagePrice")


def symbol_performance_latest(spark, base):
    perf = rolling.latest_performance(_t(spark, base))
    quotes = ops.latest_quotes(_t(spark, base, "quote_feed")).select("symbol", "price")
    return perf.join(quotes.withColumnRenamed("price", "quotePrice"), "symbol", "left").select(
        "symbol", "seq", "currentPrice", "currentAveragePrice", "priceDifferential",
        "shareDifferential", "quotePrice")


def cogroup_clicks_trades(spark, base):
    return activity.cogroup_clicks_trades(_t(spark, base, "click_feed"), _t(spark, base))


def click_trade_activity(spark, base):
    return activity.click_trade_activity(_t(spark, base, "click_feed"), _t(spark, base))


def beer_sales_in_dollars(spark, base):
    return beer.sales_in_dollars(_t(spark, base, "beer_sales"))


def beer_sales_by_type(spark, base):
    return beer.sales_by_type(_t(spark, base, "beer_sales"))


def session_trade_totals(spark, base, gap_seconds: int = 30 * 60):
    return sessions.session_trade_totals(_t(spark, base), gap_seconds)
