"""Reports on customers against plain searches over small made-up purchases."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketstream.operators import also_bought, card_audit, forecast, store_hops
from marketstream.plans import retail
from tests.builders import at


def brute_also_bought(rows, n):
    buyers = defaultdict(set)
    for customer, item in rows:
        if customer is not None and item is not None:
            buyers[item].add(customer)
    for a in buyers:
        scored = []
        for b in buyers:
            both = len(buyers[a] & buyers[b])
            if a != b and both:
                scored.append((-both / len(buyers[a] | buyers[b]), b, both))
        for rank, (score, b, both) in enumerate(sorted(scored)[:n], 1):
            yield a, rank, b, both, pytest.approx(-score)


@pytest.mark.parametrize("busy_items", [2, 12, 1000])
def test_also_bought_equals_all_pairs(spark, busy_items):
    """Some customers buy nearly all items, and nearly everybody buys one item."""
    rng = random.Random(busy_items)
    items = [f"item {k}" for k in range(30)] + ["Item 1", " item 1", "é", "😀"]
    rows = [(f"c{c}", item) for c in range(3) for item in items if rng.random() < 0.9]
    rows += [(f"c{c}", rng.choice(items)) for c in range(3, 40) for _ in range(rng.randint(1, 5))]
    rows += [(f"c{c}", "milk") for c in range(38)] + [("lone", "unshared"), (None, "milk"), ("c1", None)]
    table = spark.createDataFrame(rows + rows[:50], "customerId string, itemPurchased string")
    found = sorted(tuple(r) for r in also_bought.also_bought(table, 4, busy_items).collect())
    assert found == sorted(brute_also_bought(rows, 4), key=lambda r: r[:2])


def test_store_alerts_equal_all_pairs(spark):
    """Times are few, so many purchases share a second or lie exactly one span apart."""
    rng = random.Random(1)
    rows = [(0, k, rng.choice(["a", "b", None]), rng.choice(["1", "01", "2", "é", None]), at(10, 0) + dt.timedelta(seconds=5 * rng.randint(0, 150)))
            for k in range(400)] + [(1, 1, "a", "1", None)]
    want = set()
    for partition, offset, customer, store, time in rows:
        others = {(t, s) for _, _, c, s, t in rows if customer and store and time and c == customer and s and t and s != store
                  and time - dt.timedelta(seconds=60) <= t <= time}
        if others:
            want.add((partition, offset, len({s for _, s in others}), max(others)[1]))
    table = spark.createDataFrame(rows, "partition int, offset long, customerId string, storeId string, purchaseDate timestamp")
    found = {(r.partition, r.offset, r.otherStores, r.lastOtherStore) for r in store_hops.multi_store_alerts(table, 60).collect()}
    assert found == want and len(want) > 100


def test_reasons_for_unknown_cards(spark):
    # Made-up card numbers.
    members = [("m", "1111-1", at(1, 0)), ("m", "2222 2", at(2, 0)), ("m", "3333-3", at(2, 0)), ("m", "44444", at(5, 0)), ("m", "2222 2", at(2, 0)),
               ("back", "5", at(1, 0)), ("back", "6", at(2, 0)), ("back", "5", at(3, 0)), ("none", None, at(1, 0))]
    paid = [("m", "11111", at(1, 30), None), ("m", "11111", at(2, 0), "old_card"), ("m", "22222", at(2, 0), None), ("m", "3-3-3-3-3", at(4, 0), None),
            ("m", "44444", at(4, 59), "new_card"), ("m", "44444", at(5, 0), None), ("m", "22222", at(0, 30), "new_card"), ("m", "9", at(3, 0), "other_card"),
            ("m", "", at(3, 0), "other_card"), ("m", "22222", None, "other_card"), ("none", "x", at(3, 0), "other_card"),
            ("back", "5", at(2, 30), "old_card"), ("back", "5", at(3, 30), None), ("M", "11111", at(1, 30), "unknown_member"), (None, "1", at(1, 0), "unknown_member")]
    decoded = spark.createDataFrame([(0, k, c, card, "s", t) for k, (c, card, t, _) in enumerate(paid)] + [(0, 99, "m", None, "s", at(1, 0))],
                                    "partition int, offset long, customerId string, creditCardNumber string, storeId string, purchaseDate timestamp")
    table = spark.createDataFrame(members, "customerId string, creditCardNumber string, updatedAt timestamp")
    found = card_audit.card_on_file_check(decoded, table)
    assert found.columns == ["partition", "offset", "customerId", "storeId", "purchaseDate", "reason"]
    assert {r.offset: r.reason for r in found.collect()} == {k: reason for k, (*_, reason) in enumerate(paid) if reason}


@pytest.mark.parametrize("day", [dt.date(2026, 3, 8), dt.date(2026, 3, 5)])
def test_forecast_beats_yesterday_and_ignores_the_future(spark, data_root, day):
    purchases = retail._masked(spark, os.path.join(data_root, "sf0.01")).select("storeId", "purchaseDate").cache()
    start = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    rows = {(r.storeId, r.hour): r for r in forecast.sales_forecast(purchases, day).collect()}
    counts = {(r.storeId, r.hour): r["count"] for r in purchases.groupBy("storeId", F.date_trunc("hour", "purchaseDate").alias("hour")).count().collect()}
    stores = {r.storeId for r in purchases.where(F.col("purchaseDate") < start).select("storeId").distinct().collect() if r.storeId}
    assert len(rows) == 24 * len(stores)
    naive = own = 0.0
    for (store, hour), row in rows.items():
        assert row.actual == counts.get((store, hour), 0) and 0 <= row.forecast < float("inf")
        naive += (counts.get((store, hour - dt.timedelta(days=1)), 0) - row.actual) ** 2
        own += (row.forecast - row.actual) ** 2
    assert own < 0.8 * naive
    past = forecast.sales_forecast(purchases.where(F.col("purchaseDate") < start), day)
    assert {(r.storeId, r.hour): r.forecast for r in past.collect()} == {k: pytest.approx(r.forecast) for k, r in rows.items()}


def test_forecast_of_a_store_seen_only_long_ago(spark):
    table = spark.createDataFrame([("old", at(3, 0)), ("new", at(3, 0) + dt.timedelta(days=60)), (None, at(3, 0)), ("new", None)], "storeId string, purchaseDate timestamp")
    rows = forecast.sales_forecast(table, dt.date(2026, 5, 3)).collect()
    assert {r.storeId for r in rows} == {"old", "new"} and all(r.forecast == 0 for r in rows if r.storeId == "old")
    assert forecast.sales_forecast(table, dt.date(2026, 3, 1)).count() == 0
