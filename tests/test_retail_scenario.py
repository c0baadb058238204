"""The retail scenario: seven purchases on one day; c1 and c2 share a name."""

import pytest

from marketstream.operators import retail
from marketstream.sources import codec
from tests.builders import at, envelopes, purchase

ROWS = [  # seq, customer, first, last, department, item, quantity, price, time
    (1, "c1", "Ann", "Lee", "Coffee", "Mocha", 2, 5.00, at(10, 0, 0)),
    (2, "c1", "Ann", "Lee", "ELECTRONICS", "Radio", 3, 19.99, at(10, 20, 0)),
    (3, "c1", "Ann", "Lee", "Electronics", "Cable", 1, 5.01, at(10, 20, 1)),
    (4, "c1", "Ann", "Lee", "electronics", "Fuse", 100, 4.35, at(9, 40, 0)),
    (5, "c2", "Ann", "Lee", "Electronics", "Lamp", 1, 10.00, at(10, 5, 0)),
    (6, "c3", "Sam", "Roy", "coffee", "Drip", 1, 0.99, at(10, 0, 0)),
    (7, "c3", "Sam", "Roy", "Books & Electronics", "Atlas", 1, 30.50, at(10, 1, 0)),
]


@pytest.fixture(scope="module")
def masked(spark):
    values = [purchase(f, last, cid, dept, item, q, p, t, employee="000000" if seq == 3 else "7")
              for seq, cid, f, last, dept, item, q, p, t in ROWS]
    return codec.masked_purchases(envelopes(spark, values)).cache()


def seqs(df, col="offset"):
    return sorted(r[col] + 1 for r in df.collect())


def test_price_filter(masked):
    assert seqs(retail.price_filter(masked)) == [2, 3, 5, 7]


def test_branches(masked):
    branched = retail.branch_departments(masked)
    got = {r["offset"] + 1: r["branch"] for r in branched.collect()}
    assert got == {1: "coffee", 6: "coffee", 2: "electronics", 3: "electronics",
                   4: "electronics", 5: "electronics"}


def test_audit(masked):
    assert seqs(retail.employee_audit(masked)) == [3]
