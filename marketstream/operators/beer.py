"""Beer sales in several currencies, converted to dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketstream.functions.money import dollar_rate


def sales_in_dollars(sales: DataFrame) -> DataFrame:
    """Each sale divided by its currency's fixed rate; unknown currency gives null."""
    return sales.select("seq", "currency", "totalSale",
                        (F.col("totalSale") / dollar_rate(F.col("currency"))).alias("dollars"))


def sales_by_type(sales: DataFrame) -> DataFrame:
    """Per beer type: sales, cases, dollars of converted sales and unconverted count."""
    converted = sales.select("beerType", "numberCases",
                             (F.col("totalSale") / dollar_rate(F.col("currency"))).alias("dollars"))
    return converted.groupBy("beerType").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("numberCases").cast("long")).alias("cases"),
        F.coalesce(F.sum("dollars"), F.lit(0.0)).alias("dollars"),
        F.count_if(F.col("dollars").isNull()).alias("unconverted"))
