"""Top-N symbols by traded shares.

Equal volumes collapse to one entry (the symbol whose first trade came
first), as a ranking keyed on the volume alone would do; ``ties="keep"``
ranks every symbol instead, equal volumes ordered by first trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _collapse(totals: DataFrame, group: list[str]) -> DataFrame:
    keep = F.min_by(F.struct("symbol", "industry", "firstSeq"), "firstSeq")
    return (totals.groupBy(*group, "shares").agg(keep.alias("_s"))
            .select(*group, "shares", "_s.symbol", *([] if "industry" in group else ["_s.industry"]),
                    "_s.firstSeq"))


def top_share_volumes(totals: DataFrame, n: int = 5, ties: str = "collapse") -> DataFrame:
    """The ``n`` largest volumes per industry (null industry is a group), rank 1 first.

    ``totals`` is the output of ``share_volume_totals`` (with firstSeq).  The
    row_number filter lets Spark keep only n rows per industry before the
    shuffle.
    """
    ranked = _collapse(totals, ["industry"]) if ties == "collapse" else totals
    order = Window.partitionBy("industry").orderBy(F.col("shares").desc(), F.col("firstSeq"))
    return (ranked.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("industry", "rank", "symbol", "shares"))


def top_share_volumes_overall(totals: DataFrame, n: int = 5, ties: str = "collapse") -> DataFrame:
    """The ``n`` largest volumes over all symbols, rank 1 first."""
    ranked = _collapse(totals, []) if ties == "collapse" else totals
    order = [F.col("shares").desc(), F.col("firstSeq")]
    top = ranked.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "symbol", "shares", "industry")
