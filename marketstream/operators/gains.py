"""Sales of stock matched to the purchases they came from, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketstream.operators.ordered import HOT_ROWS, running_values, stored_hot_keys

KEYS = ["customerId", "symbol"]
#: A busy customer's trades in one symbol are scanned in slices of an hour, then of so many bought shares.
SLICE_SHARES = 1 << 34


def realized_gains(trades: DataFrame, hot_rows: int = HOT_ROWS, slice_shares: int = SLICE_SHARES) -> DataFrame:
    """One row per sale and purchase that share stock, with the profit made on it.

    All shares that a customer buys of a symbol are numbered in order of time (then
    seq).  A purchase covers a range of these numbers, and so does a sale, as the
    earliest shares go first.  Ranges that overlap are matched by going through their
    starts in order: at each, the newest purchase and the newest sale are the only
    ones that can begin to overlap.  No pairs are formed beyond the result.

    Shares sold beyond those held match nothing.  Trades without a customer or
    without shares don't count; those not marked as purchases are sales.  The profit
    is null where a price is null, and NaN where one is NaN.
    """
    buy = F.coalesce("purchase", F.lit(False))
    rows = trades.where("customerId is not null and symbol is not null and shares > 0").select(
        *KEYS, "seq", "transactionTimestamp", "sharePrice", F.col("shares").cast("long").alias("shares"), buy.alias("_buy"))
    hot = stored_hot_keys(rows, KEYS, hot_rows)
    order = [F.col("transactionTimestamp"), F.col("seq")]
    hour = F.floor(F.unix_seconds("transactionTimestamp") / 3600)
    change = F.when(F.col("_buy"), F.col("shares")).otherwise(-F.col("shares"))
    summed = running_values(rows, KEYS, order, hour, hot, sums={
        "_bought": F.when(F.col("_buy"), F.col("shares")).otherwise(0), "_net": change})
    # Shares sold without being held, before this trade: the lowest that the plain sum had fallen below zero.
    before = F.col("_net") - change
    held = before + F.col("_oversold")
    start = F.when(F.col("_buy"), F.col("_bought") - F.col("shares")).otherwise(F.col("_bought") - held)
    length = F.when(F.col("_buy"), F.col("shares")).otherwise(F.least("shares", held))
    ranges = running_values(summed, KEYS, order, hour, hot, maxima={"_oversold": -before}).select(
        *KEYS, "_buy", start.alias("start"), F.struct(start.alias("start"), (start + length).alias("end"), "seq",
                                                      F.col("transactionTimestamp").alias("time"), "sharePrice").alias("_range")) \
        .where("_range.end > start")
    matched = running_values(ranges, KEYS, [F.col("start")], F.floor(F.col("start") / slice_shares), hot, maxima={
        "bought": F.when(F.col("_buy"), F.col("_range")), "sold": F.when(~F.col("_buy"), F.col("_range"))})
    shares = F.least("bought.end", "sold.end") - F.greatest("bought.start", "sold.start")
    return matched.where("bought is not null and sold is not null").withColumn("shares", shares).where("shares > 0").select(
        F.col("sold.seq").alias("saleSeq"), F.col("bought.seq").alias("buySeq"), *KEYS, "shares",
        F.col("bought.time").alias("boughtAt"), F.col("sold.time").alias("soldAt"),
        (F.col("shares") * (F.col("sold.sharePrice") - F.col("bought.sharePrice"))).alias("profit"))
