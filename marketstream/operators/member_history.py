"""Every version of a member's details and the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketstream.functions.cards import mask_card


def masked_versions(members: DataFrame) -> DataFrame:
    """Distinct versions with masked cards, as they are stored."""
    return members.select("customerId", "firstName", "lastName", mask_card(F.col("creditCardNumber")).alias("creditCardNumber"),
                          F.col("updatedAt").alias("validFrom")).distinct()


def merge_versions(rows: DataFrame) -> DataFrame:
    """Merge rule of the stored versions: each counts once, whichever batches brought it."""
    return rows.drop("batch").distinct()


def with_periods(versions: DataFrame) -> DataFrame:
    """Add ``validTo``, the time of the member's next version (null for the current one).

    It isn't stored, so a version that comes late splits the period it falls into.
    """
    times = versions.select("customerId", "validFrom").distinct().withColumn(
        "validTo", F.lead("validFrom").over(Window.partitionBy("customerId").orderBy("validFrom")))
    return versions.join(times, ["customerId", "validFrom"]).select(*versions.columns, "validTo")
