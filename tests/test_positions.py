"""Realized gains, price alerts and customer segments against plain computations."""

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from marketstream.operators import gains, segments
from tests.builders import at, trades
from tests.compare import norm, spark_rows


def first_in_first_out(rows):
    """Matches by walking through the trades of each customer and symbol."""
    held = defaultdict(list)
    for seq, symbol, _, _, shares, price, customer, time, purchase in sorted(rows, key=lambda r: (r[7], r[0])):
        if customer is None or not shares or shares < 0:
            continue
        lots = held[customer, symbol]
        if purchase:
            lots.append([shares, seq, price, time])
            continue
        while shares and lots:
            used = min(shares, lots[0][0])
            paid = lots[0][2]
            profit = None if price is None or paid is None else used * (price - paid)
            yield seq, lots[0][1], customer, symbol, used, norm(lots[0][3]), norm(time), norm(profit)
            shares -= used
            lots[0][0] -= used
            if not lots[0][0]:
                lots.pop(0)


@pytest.mark.parametrize("hot_rows", [50, 1_000_000])
def test_gains_equal_a_walk_through_the_trades(spark, hot_rows):
    """One customer makes most trades in one symbol; many trades share a time or sell more than is held."""
    rng = random.Random(3)
    rows = [(seq * 3, "A" if rng.random() < 0.7 else rng.choice("BC"), None, None, rng.choice([None, 0, -5, 1, 10, 10, 25, 400]),
             rng.choice([None, float("nan"), 1.5, 2.0, 7.25]), rng.choice(["busy", "busy", "busy", "x", None]),
             at(0, 0) + dt.timedelta(minutes=10 * rng.randint(0, 100)), rng.choice([True, True, False, None])) for seq in range(900)]
    found = gains.realized_gains(trades(spark, rows), hot_rows=hot_rows, slice_shares=64)
    want = list(first_in_first_out(rows))
    assert spark_rows(found, found.columns) == {row: 1 for row in want} and len(want) > 200


def test_gains_of_two_purchases_and_one_sale(spark):
    rows = [(1, "A", None, None, 100, 10.0, "c", at(1, 0), True), (2, "A", None, None, 50, 12.0, "c", at(2, 0), True),
            (3, "A", None, None, 120, 13.0, "c", at(3, 0), False)]
    found = gains.realized_gains(trades(spark, rows)).select("saleSeq", "buySeq", "shares", "profit")
    assert sorted(map(tuple, found.collect())) == [(3, 1, 100, 300.0), (3, 2, 20, 20.0)]
    assert gains.realized_gains(trades(spark, [])).count() == 0


def plain_alerts(rows, price_gap, share_gap, quiet):
    last = {}
    for r in sorted(rows, key=lambda r: r.seq):
        striking = any(d is not None and abs(d) >= gap for d, gap in ((r.priceDifferential, price_gap), (r.shareDifferential, share_gap)))
        if striking and (r.symbol not in last or r.transactionTimestamp - last[r.symbol] >= quiet):
            yield r.seq, r.symbol, r.transactionTimestamp, last.get(r.symbol)
            last[r.symbol] = r.transactionTimestamp


def purchases(spark, rows):
    return spark.createDataFrame(rows, "customerId string, price double, quantity int, purchaseDate timestamp")


def test_every_customer_is_in_the_nearest_segment(spark):
    """Made-up customers of four kinds; segments are tighter than equal groups by money spent."""
    rng = random.Random(2)
    rows = [(f"c{c}", rng.uniform(1, 20) * (1 + 40 * (c % 2)), rng.randint(1, 3), at(0, 0) + dt.timedelta(minutes=rng.randint(0, 100) + 600 * (c % 4 > 1)))
            for c in range(200) for _ in range(rng.randint(1, 4 + 20 * (c % 3)))]
    k = 4
    found = segments.customer_segments(purchases(spark, rows), k).toPandas()
    newest = found["lastPurchase"].max()
    measures = [(found["purchases"] + 1).map(float), found["spent"] + 1, (newest - found["lastPurchase"]).dt.total_seconds() / 3600 + 1]
    points = np.log(np.stack([m.to_numpy(float) for m in measures], 1))
    points = (points - points.mean(0)) / points.std(0)

    def distances(groups):
        centres = np.stack([points[groups == g].mean(0) for g in range(k)])
        return np.linalg.norm(points[:, None] - centres, axis=2)
    own = found["segment"].to_numpy()
    to_centres = distances(own)
    mine = to_centres[np.arange(len(own)), own]
    assert (to_centres.min(1) >= 0.99 * mine).all()
    by_money = np.argsort(np.argsort(found["spent"].to_numpy())) * k // len(own)
    assert (mine ** 2).sum() <= (distances(by_money)[np.arange(len(own)), by_money] ** 2).sum()


def test_segments_of_few_or_no_customers(spark):
    rows = [("a", 2.0, 3, at(1, 0)), ("a", float("nan"), 1, at(2, 0)), ("b", -1.0, 1, None), (None, 1.0, 1, at(3, 0))]
    found = {r.customerId: tuple(r)[2:4] for r in segments.customer_segments(purchases(spark, rows)).collect()}
    assert found == {"a": (2, 6.0), "b": (1, 0.0)}
    empty = segments.customer_segments(purchases(spark, []))
    assert empty.count() == 0 and empty.columns == ["customerId", "segment", "purchases", "spent", "lastPurchase"]
