"""What customers' stocks could lose within an hour, judged by the past week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketstream.operators.enrichment import broadcast_if_small
from marketstream.session import reliable_checkpoint

HOURS = 168
#: The loss that 95 percent of the hours don't exceed is the 160th smallest of 168.
RANK = 160
#: So many symbols, each with its changes, are sent to every task at most.
FEW_SYMBOLS = 20_000


def hourly_changes(trades: DataFrame, as_of: Column) -> DataFrame:
    """Per symbol: its ``price`` at ``as_of`` and the relative ``changes`` in each of the hours before.

    The price at a moment is that of the latest trade until then with a usable
    price.  An hour that begins without a price has the change 0.
    """
    hours_back = F.floor((F.unix_micros(as_of) - F.unix_micros("transactionTimestamp")) / F.lit(3_600_000_000))
    usable = (F.col("sharePrice") > 0) & (F.col("sharePrice") < float("inf"))
    last = trades.where(usable).groupBy("symbol", F.greatest(HOURS - hours_back, F.lit(0)).alias("moment")).agg(
        F.max_by("sharePrice", F.struct("transactionTimestamp", "seq")).alias("_price"))
    # At most 169 rows per symbol are left; a symbol's price holds until the moment of its next one.
    by_moment = Window.partitionBy("symbol").orderBy("moment")
    change = F.col("_price") / F.lag("_price").over(by_moment) - 1
    found = last.select("symbol", "moment", "_price", F.coalesce(change, F.lit(0.0)).alias("_change")).groupBy("symbol").agg(
        F.max_by("_price", "moment").alias("price"), F.map_from_entries(F.collect_list(F.struct("moment", "_change"))).alias("_changes"))
    every_hour = F.transform(F.sequence(F.lit(1), F.lit(HOURS)), lambda hour: F.coalesce(F.col("_changes")[hour.cast("long")], F.lit(0.0)))
    return found.select("symbol", "price", every_hour.alias("changes"))


def portfolio_risk(trades: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Market value of each customer's positions at ``as_of`` and the value at risk within an hour.

    Today's positions are taken through each of the past 168 hours.  Symbols
    without a price are left out; trades after ``as_of`` don't count.  Trades not
    marked as purchases are sales.  Customers without an id are one group.
    """
    moment = F.lit(as_of)
    past = trades.where(F.col("transactionTimestamp") <= moment)
    shares = F.coalesce("shares", F.lit(0)).cast("long")
    positions = past.groupBy("customerId", "symbol").agg(F.sum(F.when(F.col("purchase"), shares).otherwise(-shares)).alias("position"))
    rates = broadcast_if_small(reliable_checkpoint(hourly_changes(past, moment)), FEW_SYMBOLS)
    # A customer's positions are few beside their changes, so they meet before the changes are joined.
    valued = positions.repartition("customerId").join(rates, "symbol") \
        .select("customerId", (F.col("position") * F.col("price")).alias("value"), "changes")
    # The market value is what is lost with a change of -1.
    losses = [(F.lit(0.0) - F.sum(F.col("value") * F.col("changes")[hour])).alias(f"_{hour}") for hour in range(HOURS)]
    return valued.groupBy("customerId").agg((-F.sum(F.col("value") * F.lit(-1.0))).alias("marketValue"), *losses).select(
        "customerId", "marketValue",
        F.element_at(F.array_sort(F.array(*[F.col(f"_{hour}") for hour in range(HOURS)])), RANK).alias("valueAtRisk"))
