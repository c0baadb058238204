"""Which feed records are decoded for the department branches.  The payloads are made up for the tests."""

from marketstream.streaming import jobs
from tests.builders import at, envelopes, purchase
from tests.test_streaming import run


def test_only_records_of_the_branches_are_decoded(spark):
    def sale(dept, item="x"):
        return purchase("A", "B", "1", dept, item, 1, 2.0, at(10, 0))
    escaped = sale("Coffee").replace(b'"Coffee"', b'"\\u0043offee"')
    feed = envelopes(spark, [sale("COFFEE"), sale("Garden"), escaped, sale("eLectronics"), sale("Garden", "coffee cup"), None, b"\xff", sale(None)])

    def kept(*branches):
        return {r["offset"] for r in jobs.branch_envelopes(feed, *branches).collect()}
    assert kept("coffee") == {0, 2, 4}
    assert kept("electronics") == {2, 3}
    assert kept("coffee", "electronics") == {0, 2, 3, 4}


def test_escaped_departments_are_paired(spark, scratch):
    coffee = purchase("A", "B", "1", "Coffee", "x", 1, 2.0, at(10, 0)).replace(b'"Coffee"', b'"\\u0043offee"')
    cable = purchase("A", "B", "1", "ELECTRONICS", "y", 1, 3.0, at(10, 5))
    envelopes(spark, [coffee, cable, purchase("A", "B", "1", "Garden", "coffee cup", 1, 3.0, at(10, 5))]).write.parquet(f"{scratch}/feed")
    source = spark.readStream.schema(spark.read.parquet(f"{scratch}/feed").schema).parquet(f"{scratch}/feed")
    for query in jobs.purchase_correlation(source, f"{scratch}/pairs", f"{scratch}/branches", f"{scratch}/ck", available_now=True):
        run(query)
    assert [(r["coffee_offset"], r["electronics_offset"]) for r in spark.read.parquet(f"{scratch}/pairs").collect()] == [(0, 1)]
    assert {(r["output"], r["offset"]) for r in spark.read.parquet(f"{scratch}/branches").collect()} == {("coffee", 0), ("electronics", 1)}
