"""Groups of customers who buy alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

from marketstream.session import reliable_checkpoint

FEATURES = ["_often", "_much", "_recent"]


def customer_activity(masked: DataFrame) -> DataFrame:
    """Purchases, money spent and time of the last purchase per customer id."""
    money = F.col("price") * F.col("quantity")
    counted = F.when((money > 0) & (money < float("inf")), money).otherwise(0.0)
    return masked.where("customerId is not null").groupBy("customerId").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(counted).alias("spent"), F.max("purchaseDate").alias("lastPurchase"))


def customer_segments(masked: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Put each customer into one of ``k`` segments by how often, for how much and how recently they buy.

    The three measures are compared on a logarithmic scale, with equal weight.
    Customers without any purchase date count as average in recency.  With fewer
    than ``k`` different customers there are fewer segments.
    """
    customers = reliable_checkpoint(customer_activity(masked))
    newest = customers.agg(F.max(F.unix_micros("lastPurchase"))).first()[0]
    hours = (F.lit(newest) - F.unix_micros("lastPurchase")) / 3.6e9
    measured = customers.select("*", F.log1p("purchases").alias("_often"), F.log1p("spent").alias("_much"), F.log1p(hours).alias("_recent"))
    stats = measured.agg(*[F.avg(c).alias(c) for c in FEATURES], *[F.stddev_pop(c).alias(f"{c}_width") for c in FEATURES]).first()

    def scaled(name: str) -> Column:
        width = stats[f"{name}_width"]
        return F.coalesce((F.col(name) - stats[name]) / width, F.lit(0.0)) if width and width > 1e-12 else F.lit(0.0)
    points = VectorAssembler(inputCols=FEATURES, outputCol="_point").transform(measured.withColumns({c: scaled(c) for c in FEATURES}))
    different = points.select(*FEATURES).distinct().limit(k).count()
    if different < 2:
        return customers.select("customerId", F.lit(0).alias("segment"), "purchases", "spent", "lastPurchase")
    model = KMeans(k=different, seed=seed, featuresCol="_point", predictionCol="segment", maxIter=300, tol=1e-5).fit(points)
    return model.transform(points).select("customerId", "segment", "purchases", "spent", "lastPurchase")
