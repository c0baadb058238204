"""Trade totals per customer activity session.

A trade less than ``gap`` after the customer's previous trade joins that
trade's session; otherwise it opens a new one.  Trades are first summed up to
partial sessions within slices of time, so a very active customer is still
processed by many tasks; then each customer's few partial sessions are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketstream.functions.time import utc_iso_text


def _money():
    price, shares = F.col("sharePrice"), F.col("shares")
    return F.when(price.isNull() | shares.isNull(), F.lit(0.0)).otherwise(price * shares)


def session_label(customer, start):
    """Session label: customer id and session start in UTC (whatever the
    session time zone)."""
    return F.concat(customer, F.lit("@"), utc_iso_text(start))


def session_trade_totals(trades: DataFrame, gap_seconds: int,
                         bucket_seconds: int = 3600) -> DataFrame:
    """One row per (customerId, session): start, end (last trade + gap), label,
    total shares and total money traded.  Null customers are left out."""
    ts = F.col("transactionTimestamp")
    bucket = F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds))
    known = trades.where(F.col("customerId").isNotNull()).select(
        "customerId", "seq", "transactionTimestamp", "shares", "sharePrice")
    gap = F.lit(gap_seconds * 1_000_000)

    def opens(time, last, window):
        """1 for a row that begins a session, given the end of the one before it."""
        before = F.lag(last).over(window)
        return F.when(before.isNull() | (F.unix_micros(time) - F.unix_micros(before) >= gap), 1).otherwise(0)

    in_slice = Window.partitionBy("customerId", "_bucket").orderBy(ts, "seq")
    parts = known.withColumn("_bucket", bucket).withColumn("_opens", opens(ts, ts, in_slice)) \
        .withColumn("_part", F.sum("_opens").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("customerId", "_bucket", "_part").agg(
            F.min(ts).alias("_start"), F.max(ts).alias("_end"),
            F.sum(F.coalesce(F.col("shares"), F.lit(0)).cast("long")).alias("_shares"), F.sum(_money()).alias("_price"))
    of_customer = Window.partitionBy("customerId").orderBy("_bucket", "_part")
    grouped = parts.withColumn("_opens", opens(F.col("_start"), F.col("_end"), of_customer)) \
        .withColumn("_session", F.sum("_opens").over(of_customer.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("customerId", "_session").agg(
            F.min("_start").alias("sessionStart"), F.max("_end").alias("_last"),
            F.sum("_shares").alias("totalShares"), F.sum("_price").alias("totalPrice"))
    return grouped.select(
        "customerId", "sessionStart",
        (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("sessionEnd"),
        session_label(F.col("customerId"), F.col("sessionStart")).alias("sessionInfo"),
        "totalShares", "totalPrice")
