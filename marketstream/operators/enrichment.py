"""Lookups joined onto trade summaries: names and industry news.

The company list and the news feed are fixed-size feeds; they are broadcast
after their size is checked (:func:`broadcast_if_small`).  The member lookup
grows with the customers, so it joins by shuffle unless adaptive execution
measures it small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it holds at most ``max_rows`` rows.

    Counts the lookup first (one small job), so the decision rests on its
    actual size; a larger lookup is returned unmarked and joins by shuffle.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def current_news(news: DataFrame) -> DataFrame:
    """The news item of greatest seq per industry (even a null item)."""
    return (news.where(F.col("industry").isNotNull())
            .groupBy("industry").agg(F.max_by("news", "seq").alias("news")))


def with_names(summaries: DataFrame, names: DataFrame, companies: DataFrame) -> DataFrame:
    """Add customerName (by customerId) and companyName (by upper-case symbol)."""
    named = summaries.join(names, "customerId", "left")
    company = broadcast_if_small(companies.withColumnRenamed("symbol", "_symbol"))
    joined = named.join(company, named["stockTicker"] == company["_symbol"], "left")
    return joined.select("customerId", "stockTicker", "industry", "summaryCount",
                         "customerName", "companyName")


def with_news(rows: DataFrame, news: DataFrame) -> DataFrame:
    """Add the current news item of each row's industry (null when none)."""
    latest = broadcast_if_small(current_news(news).withColumnRenamed("industry", "_industry"))
    joined = rows.join(latest, rows["industry"] == latest["_industry"], "left")
    return joined.drop("_industry")
