import datetime as dt

import pytest

from marketstream.operators import ranking, sessions, slippage, trades as ops
from marketstream.schemas import QUOTE_SCHEMA
from tests.builders import at, trades


def base_trades(spark, sector="Energy"):
    return trades(spark, [
        (1, "AAA", sector, "Oil", 10, 2.0, "c1", at(10, 0), True),
        (2, "AAA", sector, "Oil", 30, 4.0, "c1", at(10, 5), True),
    ])


def test_reduce_trades(spark):
    row = ops.reduce_trades(base_trades(spark)).first()
    assert (row["seq"], row["shares"], row["sharePrice"]) == (1, 40, 2.0)


def test_summary_literal_rule(spark):
    row = ops.symbol_trade_summary(base_trades(spark), "mining").first()
    assert (row["amount"], row["sharesPurchased"], row["sharesSold"]) == (6.0, 0, 40)
    row = ops.symbol_trade_summary(base_trades(spark), "energy").first()
    assert (row["sharesPurchased"], row["sharesSold"]) == (40, 0)


def test_recent_summaries(spark):
    df = spark.createDataFrame([("A", 1000)], "tickerSymbol string, lastUpdatedTime long")
    assert ops.recent_summaries(df, 1500, 500).count() == 1
    assert ops.recent_summaries(df, 1501, 500).count() == 0
    assert ops.recent_summaries(df, 0, 500).count() == 1


def test_customer_totals(spark):
    row = ops.customer_trade_totals(base_trades(spark)).first()
    assert (row["totalShares"], row["totalPrice"], row["averagePrice"]) == (40, 140.0, 3.5)


def test_merge_totals_equals_whole(spark):
    t = base_trades(spark)
    merged = ops.merge_trade_totals(ops.customer_trade_totals(t.where("seq <= 1")),
                                    ops.customer_trade_totals(t.where("seq > 1")))
    assert merged.first()["averagePrice"] == 3.5


def rolling_input(spark, n=21, symbol="S"):
    return trades(spark, [(i, symbol, "x", "y", 100, float(i), "c", at(10, 0), True)
                          for i in range(1, n + 1)])


def test_top_n_collapses_equal_volumes(spark):
    volumes = [("A", 50), ("B", 50), ("C", 40), ("D", 30), ("E", 20), ("F", 10), ("G", 5)]
    rows = [(i + 1, s, "x", "Tech", v, 1.0, "c", at(10, 0), True) for i, (s, v) in enumerate(volumes)]
    totals = ops.share_volume_totals(trades(spark, rows))
    top = [r["symbol"] for r in ranking.top_share_volumes(totals).orderBy("rank").collect()]
    assert top == ["A", "C", "D", "E", "F"]
    keep = [r["symbol"] for r in ranking.top_share_volumes(totals, ties="keep").orderBy("rank").collect()]
    assert keep == ["A", "B", "C", "D", "E"]
    overall = [r["symbol"] for r in ranking.top_share_volumes_overall(totals).orderBy("rank").collect()]
    assert overall == ["A", "C", "D", "E", "F"]


def test_sessions_split_at_gap(spark):
    t0 = at(10, 0)
    rows = [(1, "S", "x", "y", 1, 1.0, "c1", t0, True),
            (2, "S", "x", "y", 1, 1.0, "c1", t0 + dt.timedelta(minutes=29, seconds=59), True),
            (3, "S", "x", "y", 1, 1.0, "c1", t0 + dt.timedelta(minutes=59, seconds=59), True),
            (4, "S", "x", "y", 1, 1.0, "c1", t0 + dt.timedelta(hours=3), True),
            (5, "S", "x", "y", 1, 1.0, None, t0, True)]
    got = sessions.session_trade_totals(trades(spark, rows), 30 * 60, bucket_seconds=600)
    starts = sorted((r["sessionStart"], r["totalShares"]) for r in got.collect())
    assert [s for _, s in starts] == [2, 1, 1]


def test_slippage_takes_the_latest_quote_at_the_time_of_the_trade(spark):
    made = trades(spark, [
        (1, "S", "x", "y", 1, 10.0, "c", at(9, 59), True),    # before any quote
        (2, "S", "x", "y", 1, 10.0, "c", at(10, 0), True),    # at the time of two quotes
        (3, "S", "x", "y", 1, None, "c", at(15, 30), True),   # hours later
        (3, "S", "x", "y", 1, float("nan"), "c", at(15, 30), True),
        (4, None, "x", "y", 1, 10.0, "c", at(11, 0), True),
        (5, "S", "x", "y", 1, 10.0, "c", None, True)])
    quotes = spark.createDataFrame([
        (1, "t", "S", 7.0, at(10, 0)), (2, "t", "S", 8.0, at(10, 0)), (3, "t", "S", None, at(10, 5)),
        (4, "u", "S", 1.0, at(9, 0)), (5, "t", "S", 9.0, at(16, 0)), (6, "t", None, 9.0, at(9, 0))], QUOTE_SCHEMA)
    for seconds in (60, 3600, 10**6):
        got = slippage.quote_trade_slippage(made, quotes, "t", seconds).select("seq", "quoteSeq", "gap").collect()
        assert sorted(map(str, map(tuple, got))) == [
            "(1, None, None)", "(2, 2, 2.0)", "(3, 2, None)", "(3, 2, nan)", "(4, None, None)", "(5, None, None)"]
