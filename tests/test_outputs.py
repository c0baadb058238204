"""Values of the outputs that other tests only count or time."""

import datetime as dt
import json
import os

import pytest

from marketstream.plans import streams
from marketstream.sources import codec
from marketstream.sources.tables import read_table
from marketstream.operators import trades


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def purchases(spark, base):
    return {(r.partition, r.offset): r for r in codec.masked_purchases(read_table(spark, base, "purchase_feed")).collect()}


def test_each_customer_is_in_one_partition(spark, base, purchases):
    rows = streams.colocate_by_customer(spark, base, n=5).collect()
    assert {(r.partition, r.offset): r.customerId for r in rows} == {k: p.customerId for k, p in purchases.items()}
    places = {}
    for r in rows:
        places.setdefault(r.customerId, set()).add(r.target)
    assert all(len(p) == 1 for p in places.values()) and set.union(*places.values()) == set(range(5))


def test_branch_outputs_hold_the_whole_purchase(spark, base, purchases):
    rows = streams.purchase_branch_outputs(spark, base).collect()
    want = {k: p for k, p in purchases.items() if (p.department or "").lower() in ("coffee", "electronics")}
    assert {(r.partition, r.offset) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        purchase, record = want[r.partition, r.offset], json.loads(r.record)
        assert r.output == purchase.department.lower() and r.key == purchase.customerId
        assert [record.get(c) for c in ("itemPurchased", "creditCardNumber", "quantity", "storeId")] == [
            purchase.itemPurchased, purchase.creditCardNumber, purchase.quantity, purchase.storeId]


def test_processing_time_is_now(spark, base, purchases):
    before = dt.datetime.now()
    rows = streams.processing_time_stamp(spark, base).collect()
    assert len(rows) == len(purchases) and len({r.processedAt for r in rows}) == 1
    assert before <= rows[0].processedAt <= dt.datetime.now()


def test_ticker_quotes(spark):
    companies = spark.createDataFrame([("aBc", 1.005), ("XY", 2.675), ("z", 10.0)], "symbol string, price double")
    assert [tuple(r) for r in trades.ticker_quotes(companies).collect()] == [("ABC", 1.0), ("XY", 2.67), ("Z", 10.0)]
