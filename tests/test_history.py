"""Stored tables that don't depend on the order in which batches come."""

import itertools
import os

from pyspark.sql import functions as F

from marketstream.operators import history, member_history, price_bars
from marketstream.sources import codec, sinks
from marketstream.sources.tables import read_table
from tests.compare import spark_rows


def test_history_is_the_same_for_any_order_of_batches(spark, data_root, scratch):
    masked = codec.masked_purchases(read_table(spark, os.path.join(data_root, "odd"), "purchase_feed")).cache()
    rows = history.sale_rows(masked).cache()
    whole = history.merge_sales(rows)
    want = spark_rows(whole.withColumn("first", F.to_json("first")), whole.columns)
    parts = [rows.where(F.pmod(F.hash("first.partition", "first.offset"), F.lit(3)) == k) for k in range(3)]
    for n, order in enumerate([(0, 1, 2), (2, 0, 1)]):
        table = f"{scratch}/{n}"
        for batch_id, k in enumerate(order):
            sinks.merge_days(spark, table, parts[k], history.merge_sales, batch_id)
        # Running batches again changes nothing.
        sinks.merge_days(spark, table, parts[order[2]], history.merge_sales, 2)
        sinks.merge_days(spark, table, parts[order[0]], history.merge_sales, 0)
        stored = sinks.read_days(spark, table, rows.schema)
        assert spark_rows(stored.select(*whole.columns).withColumn("first", F.to_json("first")), whole.columns) == want
        assert stored.agg(F.sum("copies")).first()[0] == rows.count()
    assert whole.where("copies > 1").count() > 0


def test_a_batch_that_broke_off_is_not_read(spark, data_root, scratch):
    rows = history.sale_rows(codec.masked_purchases(read_table(spark, os.path.join(data_root, "sf0.001"), "purchase_feed"))).cache()
    assert sinks.read_days(spark, scratch, rows.schema).count() == 0
    sinks.merge_days(spark, scratch, rows, history.merge_sales, 0)
    before = sinks.read_days(spark, scratch, rows.schema).count()
    sinks.replace_batch_partitions(rows.limit(5), scratch, 1, ["day"])
    assert sinks.read_days(spark, scratch, rows.schema).count() == before


def test_bars_do_not_depend_on_the_order_of_arrival(spark, data_root, scratch):
    trades = read_table(spark, os.path.join(data_root, "sf0.001"), "stock_trades").cache()
    whole = price_bars.finished_bars(price_bars.partial_bars(trades, 900))
    want = spark_rows(whole, whole.columns)
    parts = [trades.where(F.pmod(F.hash("seq"), F.lit(3)) == k) for k in range(3)]
    for n, order in enumerate(itertools.islice(itertools.permutations(range(3)), 2)):
        for batch_id, k in enumerate(order):
            sinks.merge_batch(f"{scratch}/{n}", price_bars.partial_bars(parts[k], 900), batch_id)
        stored = price_bars.finished_bars(sinks.read_keyed(spark, f"{scratch}/{n}", price_bars.merge_bars))
        assert spark_rows(stored, whole.columns) == want


def test_bar_of_hand_made_trades(spark):
    rows = [(3, "A", 10, 5.0, 3600), (1, "A", None, 7.0, 3600), (2, "A", 10, 6.0, 7199), (4, "A", 1, float("nan"), 3700), (5, "A", 1, float("inf"), 3700),
            (6, "A", 1, None, 3700), (7, "A", None, 2.0, 7200), (8, "B", 4, -1.0, -1)]
    trades = spark.createDataFrame(rows, "seq long, symbol string, shares int, sharePrice double, t long") \
        .withColumn("transactionTimestamp", F.timestamp_seconds("t"))
    bars = price_bars.finished_bars(price_bars.partial_bars(trades, 3600)).withColumn("barStart", F.unix_seconds("barStart"))
    assert sorted(map(tuple, bars.collect())) == [
        ("A", 3600, 7.0, 7.0, 5.0, 6.0, 3, 20, 5.5), ("A", 7200, 2.0, 2.0, 2.0, 2.0, 1, 0, None), ("B", -3600, -1.0, -1.0, -1.0, -1.0, 1, 4, -1.0)]


def test_a_late_member_version_splits_a_period(spark, scratch):
    # Made-up members and card numbers.
    rows = [("1", "Ann", "Lee", "1111-2222-3333-4444", 10), ("1", "Ann", "Roy", None, 30), ("1", "Ann", "Poe", "1111-2222-3333-4444", 20), ("2", None, None, "5", 5)]
    members = spark.createDataFrame(rows, "customerId string, firstName string, lastName string, creditCardNumber string, t long") \
        .withColumn("updatedAt", F.timestamp_seconds("t"))
    for batch_id, part in enumerate(["t in (10, 30)", "t in (5, 20)", "t in (5, 10)"]):
        sinks.merge_batch(scratch + "/m", member_history.masked_versions(members.where(part)), batch_id)
    found = member_history.with_periods(sinks.read_keyed(spark, scratch + "/m", member_history.merge_versions))
    assert sorted((r[0], r[1], r[2], r[3]) for r in found.select(
        F.unix_seconds("validFrom"), F.unix_seconds("validTo"), "lastName", "creditCardNumber").collect()) == [
        (5, None, None, "xxxx"), (10, 20, "Lee", "xxxx-xxxx-xxxx-4444"), (20, 30, "Poe", "xxxx-xxxx-xxxx-4444"), (30, None, "Roy", None)]
