"""Purchases by a customer who was at another store only minutes before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def multi_store_alerts(masked: DataFrame, span_seconds: int) -> DataFrame:
    """Purchases for which the same customer bought at another store up to ``span_seconds`` before.

    Both ends count, so purchases in one second flag each other.  otherStores is
    the number of such stores, lastOtherStore the latest (of several in one
    second, the greatest text).

    No pairs are made.  A store counts for a customer from a purchase there until
    ``span_seconds`` after it; the stores that count at one time are a running
    sum of those that begin and end.  Purchases are first reduced to one row per
    customer, time and store, then to one per customer and time.  As times are
    whole seconds, the busiest customer has no more rows than the feed has seconds.
    """
    span = F.lit(span_seconds * 1_000_000)
    bought = masked.where("customerId is not null and storeId is not null and purchaseDate is not null") \
        .select("partition", "offset", "customerId", "storeId", "purchaseDate", F.unix_micros("purchaseDate").alias("time"))
    at_store = Window.partitionBy("customerId", "storeId").orderBy("time")
    visits = bought.select("customerId", "storeId", "time").distinct() \
        .withColumn("before", F.lag("time").over(at_store)).withColumn("next", F.lead("time").over(at_store))
    begins = visits.select("customerId", "time", "storeId",
                           F.when(F.col("before") >= F.col("time") - span, 0).otherwise(1).alias("change"))
    ends = visits.where(F.col("next").isNull() | (F.col("next") > F.col("time") + span)) \
        .select("customerId", (F.col("time") + span + 1).alias("time"), F.lit(-1).alias("change"))
    times = begins.unionByName(ends, allowMissingColumns=True).groupBy("customerId", "time").agg(
        F.sum("change").alias("change"), F.sort_array(F.collect_set("storeId"), asc=False).alias("stores"))

    so_far = Window.partitionBy("customerId").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # The latest store, and the latest one that differs from it.
    latest, second = F.get("stores", F.lit(0)), F.get("stores", F.lit(1))
    states = times.withColumn("latest", latest).withColumn("previous", F.last("latest", ignorenulls=True).over(earlier)) \
        .withColumn("other", F.last(F.coalesce(second, F.when(F.col("previous") != F.col("latest"), F.col("previous"))),
                                    ignorenulls=True).over(so_far)) \
        .withColumn("otherStores", F.sum("change").over(so_far) - 1)
    return bought.join(states.where("latest is not null and otherStores > 0"), ["customerId", "time"]).select(
        "partition", "offset", "customerId", "storeId", "purchaseDate", "otherStores",
        F.when(F.col("latest") != F.col("storeId"), F.col("latest")).otherwise(F.col("other")).alias("lastOtherStore"))
