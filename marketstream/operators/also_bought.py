"""For every item, the items whose buyers overlap most with its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marketstream.operators.enrichment import broadcast_if_small
from marketstream.session import reliable_checkpoint

#: Item ids with their counts of buyers are sent to every task if there are at most so many.
FEW_ITEMS = 1_000_000


def also_bought(masked: DataFrame, n: int = 10, task_pairs: int = 100_000_000) -> DataFrame:
    """(item, rank, otherItem, customers, similarity) of the ``n`` items most similar to each.

    similarity is the number of customers who bought both, divided by those who
    bought either; ties go to otherItem in code point order.  Items without a
    shared buyer give no row.

    Items are dealt out in blocks.  A block gets the whole basket of everyone who
    bought one of its items, and counts and ranks there whatever was bought with
    these.  So baskets are shuffled, not the far more numerous pairs of items, and
    a customer who buys most of the catalogue is work for many tasks.  There are
    enough blocks for each to count about ``task_pairs`` pairs.
    """
    bought = masked.where("customerId is not null and itemPurchased is not null") \
        .select("customerId", F.col("itemPurchased").alias("item")).distinct()
    bought = reliable_checkpoint(bought)
    # Names may be long.  Ids that follow their order stand for them until the end.
    items = reliable_checkpoint(bought.groupBy("item").agg(F.count("*").alias("size")).sort("item")
                                .withColumn("id", F.monotonically_increasing_id()))
    baskets = reliable_checkpoint(bought.join(items, "item").groupBy("customerId")
                                  .agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1).select("ids"))
    count = items.count()
    pairs = baskets.agg(F.sum(F.size("ids").cast("double") * F.size("ids"))).first()[0] or 0
    tasks = int(masked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, min(count, max(tasks, int(pairs // task_pairs))))

    def block(item):
        return F.pmod(F.hash(item), F.lit(blocks))

    sizes = broadcast_if_small(items.select("id", "size"), FEW_ITEMS)
    customers = F.col("customers")
    ranking = Window.partitionBy("block", "a").orderBy(F.col("similarity").desc(), "b")
    found = baskets.select("ids", F.explode(F.array_distinct(F.transform("ids", block))).alias("block")) \
        .repartitionById(blocks, F.col("block")) \
        .select("block", "ids", F.explode(F.filter("ids", lambda item: block(item) == F.col("block"))).alias("a")) \
        .select("block", "a", F.explode("ids").alias("b")).where("a != b") \
        .groupBy("block", "a", "b").agg(F.count("*").alias("customers")) \
        .join(sizes.withColumnsRenamed({"id": "a", "size": "size_a"}), "a") \
        .join(sizes.withColumnsRenamed({"id": "b", "size": "size_b"}), "b") \
        .withColumn("similarity", customers / (F.col("size_a") + F.col("size_b") - customers)) \
        .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= n)
    return found.join(items.select(F.col("id").alias("a"), "item"), "a") \
        .join(items.select(F.col("id").alias("b"), F.col("item").alias("otherItem")), "b") \
        .select("item", "rank", "otherItem", "customers", "similarity")
