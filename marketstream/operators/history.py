"""The purchase history: every sale once, however often the producer sent it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketstream.functions.time import utc_day
from marketstream.schemas import PURCHASE_COLUMNS


def sale_rows(masked: DataFrame) -> DataFrame:
    """Masked purchases as rows of the history, each for one copy of its sale."""
    return masked.select(utc_day(F.col("purchaseDate")).alias("day"),
                         F.struct("timestamp", "partition", "offset").alias("first"), *PURCHASE_COLUMNS,
                         F.lit(1).cast("long").alias("copies"))


def merge_sales(rows: DataFrame) -> DataFrame:
    """One row per sale: its first record in arrival order and the number of its copies.

    Rows equal in all twelve purchase fields are one sale; null equals null.
    Merging merged rows again gives the same result in any order.
    """
    return rows.groupBy("day", *PURCHASE_COLUMNS).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
