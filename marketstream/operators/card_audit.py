"""Purchases paid with a card that the customer had not registered at that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _digits(card: Column) -> Column:
    """The digits of a card number; null if it has none, so that it equals no other."""
    digits = F.regexp_replace(card, "[^0-9]", "")
    return F.when(digits != "", digits)


def card_on_file_check(decoded: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases with a card other than those of the member versions in force at purchaseDate.

    In force are the versions with the greatest updatedAt up to then, all of
    them if several tie.  reason is ``unknown_member``, ``old_card`` (the card of
    an earlier version), ``new_card`` (that of a later one) or ``other_card``.
    No card number is kept.

    A version holds until the customer's next one, so most purchases find their
    card by customer and number in one join and are done; only the rest is
    looked at again.
    """
    versions = members.select("customerId", F.col("updatedAt").alias("since"), _digits(F.col("creditCardNumber")).alias("card")).distinct()
    times = versions.select("customerId", "since").distinct().withColumn(
        "until", F.lead("since").over(Window.partitionBy("customerId").orderBy("since")))
    in_force = versions.join(times, ["customerId", "since"])
    paid = decoded.where(F.col("creditCardNumber").isNotNull()).select(
        "partition", "offset", "customerId", "storeId", "purchaseDate", _digits(F.col("creditCardNumber")).alias("card"))
    date = F.col("p.purchaseDate")
    off = paid.alias("p").join(
        in_force.alias("v"), (F.col("p.customerId") == F.col("v.customerId")) & (F.col("p.card") == F.col("v.card"))
        & (date >= F.col("v.since")) & (F.col("v.until").isNull() | (date < F.col("v.until"))), "left_anti")

    # The card isn't in force, so a version that had it before is an older one.
    cards = versions.where(F.col("card").isNotNull()).groupBy("customerId", "card").agg(
        F.min("since").alias("first"), F.max("since").alias("last"))
    known = members.select("customerId").distinct().withColumn("known", F.lit(True))
    reason = (F.when(F.col("known").isNull(), "unknown_member")
              .when(F.col("first") <= F.col("purchaseDate"), "old_card")
              .when(F.col("last") > F.col("purchaseDate"), "new_card").otherwise("other_card"))
    return off.join(known, "customerId", "left").join(cards, ["customerId", "card"], "left").select(
        "partition", "offset", "customerId", "storeId", "purchaseDate", reason.alias("reason"))
