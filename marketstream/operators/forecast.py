"""Purchases to expect at each store for every hour of a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from marketstream.functions.time import utc_hour

#: So many days of what its daily total lets expect are mixed with a store's own counts of an hour.
PRIOR_DAYS = 7.0


def sales_forecast(masked: DataFrame, day: dt.date, history_days: int = 28, prior_days: float = PRIOR_DAYS) -> DataFrame:
    """(storeId, hour, forecast, actual) for the 24 UTC hours of ``day`` and each store with earlier purchases.

    The forecast is learned from up to ``history_days`` days before ``day`` and
    from nothing later.  Each store has its daily rate, and all stores share one
    profile of the day.  A store's own mean of an hour is drawn towards the
    product of the two, the less the more days it has been seen.
    """
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    seconds = F.unix_seconds(utc_hour(F.col("purchaseDate")))
    counts = masked.where("storeId is not null and purchaseDate is not null").groupBy("storeId", seconds.alias("slot")) \
        .agg(F.count("*").alias("n")).where(F.col("slot") < start + 86_400)
    known = counts.where(F.col("slot") < start)
    past = known.where(F.col("slot") >= start - history_days * 86_400).withColumn("clock", F.pmod("slot", F.lit(86_400)))

    # How often each hour of the day has been seen since the first purchase, and its share of a day's purchases.
    clock_hours = F.sequence(F.lit(0), F.lit(82_800), F.lit(3_600))
    began = past.agg(F.min("slot").alias("began"))
    clocks = began.select("began", F.explode(clock_hours).alias("clock")) \
        .withColumn("days", F.floor((F.lit(start - 86_400) + F.col("clock") - F.col("began")) / 86_400) + 1)
    hourly = clocks.join(past.groupBy("clock").agg(F.sum("n").alias("all")), "clock", "left") \
        .withColumn("rate", F.coalesce(F.try_divide("all", "days"), F.lit(0.0)))
    daily = hourly.agg(F.sum("rate")).scalar()
    seen = hourly.agg(F.sum(F.col("rate") * F.col("days"))).scalar()
    profile = F.broadcast(hourly.select("clock", "days", (F.col("rate") / daily).alias("share"), (seen / daily).alias("length")))

    stores = known.select("storeId").distinct().withColumn("clock", F.explode(clock_hours)).join(past.groupBy("storeId").agg(F.sum("n").alias("sold")), "storeId", "left")
    own = past.groupBy("storeId", "clock").agg(F.sum("n").alias("own"))
    actual = counts.where(F.col("slot") >= start).select("storeId", (F.col("slot") - start).alias("clock"), F.col("n").alias("actual"))
    expected = F.coalesce(F.col("sold") / F.col("length") * F.col("share"), F.lit(0.0))
    forecast = (F.coalesce("own", F.lit(0)) + F.lit(prior_days) * expected) / (F.col("days") + F.lit(prior_days))
    return stores.join(profile, "clock").join(own, ["storeId", "clock"], "left").join(actual, ["storeId", "clock"], "left").select(
        "storeId", F.timestamp_seconds(F.col("clock") + start).alias("hour"), forecast.alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
