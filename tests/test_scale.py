"""Work that must not gather in one task or grow with pairs of rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketstream.operators import also_bought, risk
from marketstream.plans import streams
from marketstream.schemas import TRADE_SCHEMA
from marketstream.sources import sinks
from marketstream.streaming import jobs
from tests.builders import at, envelopes, purchase
from tests.test_sizing import plan


def test_large_batches_are_landed_by_more_tasks(spark, scratch):
    """The payloads are made up for the test."""
    feed = envelopes(spark, [b"x" * 1000] * 400)
    sinks.land_records(spark, feed.union(feed), f"{scratch}/landed", task_bytes=10_000)
    landed = spark.read.parquet(f"{scratch}/landed")
    assert landed.count() == 400
    assert len(landed.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_busy_customers_partition_is_written_by_several_tasks(spark, scratch):
    feed = [purchase("Ann", "Lee", "busy", "Toys", f"item {k}", 1, 2.0, at(10, 0)) for k in range(3000)]
    envelopes(spark, feed).write.parquet(f"{scratch}/purchase_feed.parquet")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = streams.colocate_by_customer(spark, scratch, n=3)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows.count() == 3000 and rows.select("target").distinct().count() == 1
    assert len(rows.inputFiles()) > 1


def test_risk_needs_no_row_per_hour(spark):
    trades = spark.createDataFrame([(1, "AB", "s", "i", 5, 10.0, "c", at(1, 0), True), (2, "AB", "s", "i", 1, 8.0, None, at(2, 0), True)], TRADE_SCHEMA)
    found = risk.portfolio_risk(trades, at(3, 0).replace(tzinfo=None))
    assert {tuple(r) for r in found.collect()} == {("c", 40.0, 0.0), (None, 8.0, 0.0)}
    assert "Generate" not in plan(found)


def test_pairs_of_items_are_not_shuffled(spark):
    rows = spark.range(60).select((F.col("id") % 20).cast("string").alias("customerId"), (F.col("id") % 7).cast("string").alias("itemPurchased"))
    found = also_bought.also_bought(rows, 3)
    assert found.count() == 21 and "hashpartitioning(a#" not in plan(found.select("rank"))


def test_shuffles_of_large_batches_get_more_tasks(spark):
    session = spark.newSession()
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    jobs._widen_shuffles(session.range(1000), task_rows=10)
    assert session.conf.get("spark.sql.shuffle.partitions") == "101"
    jobs._widen_shuffles(session.range(10), task_rows=10)
    assert session.conf.get("spark.sql.shuffle.partitions") == "101"
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == before
