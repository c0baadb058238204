"""Erasing customers from a landed table.  All ids and payloads are made up."""

import os

from pyspark.sql import functions as F

from marketstream.schemas import ENVELOPE_SCHEMA
from marketstream.sources import erasure, sinks
from tests.builders import at, envelopes, purchase

IDS = ["0000000017", "0000000027"]


def sale(customer):
    return purchase("Ann", "Lee", customer, "Toys", "ball", 1, 2.0, at(9, 0))


def offsets(spark, table):
    return sorted(r.offset for r in erasure.read_landed(spark, table).select("offset").collect())


def test_erased_customers_stay_away(spark, scratch):
    escaped = sale(IDS[0]).replace(b"0000000017", b"000000001\\u0037")
    assert b"0000000017" not in escaped
    values = [sale(IDS[0]), sale(IDS[1]), sale("0000000099"), None, sale(IDS[0])[:60] + b"0000000017", b"\xff\xfe" + b"9900000000171" + b"\xff",
              escaped, b"000000001 7", b"", b"\xff\x00"]
    keyed = spark.createDataFrame([(100, 0, b"id:0000000027", None, "transactions", at(12, 0), 0)], ENVELOPE_SCHEMA)
    feed = envelopes(spark, values).union(keyed)
    sinks.land_records(spark, feed, f"{scratch}/landed")
    listed = [spark.createDataFrame([(i,)], "customerId string") for i in IDS]
    erasure.erase_customers(spark, f"{scratch}/landed", f"{scratch}/one", listed[0])
    assert offsets(spark, f"{scratch}/one") == [1, 2, 3, 7, 8, 9, 100]
    erasure.erase_customers(spark, f"{scratch}/one", f"{scratch}/two", listed[1])
    erasure.erase_customers(spark, f"{scratch}/landed", f"{scratch}/both", listed[0].union(listed[1]).union(listed[0]))
    erasure.erase_customers(spark, f"{scratch}/both", f"{scratch}/again", listed[0])
    for table in ("two", "both", "again"):
        sinks.land_records(spark, feed, f"{scratch}/{table}")
        assert offsets(spark, f"{scratch}/{table}") == [2, 3, 7, 8, 9]
    kept = erasure.read_landed(spark, f"{scratch}/both").drop("day").select(*ENVELOPE_SCHEMA.names)
    assert kept.exceptAll(feed).count() == 0
    ids = spark.read.parquet(f"{scratch}/both/{sinks.ERASED}")
    assert ids.columns == ["topic", "partition", "offset"] and ids.count() == 6
    # No file of the new table holds an erased id.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(os.path.join(scratch, "both"))
    assert files.where(F.locate("0000000017", F.decode("content", "ISO-8859-1")) > 0).count() == 0


def test_erasing_from_an_empty_table(spark, scratch):
    sinks.land_records(spark, envelopes(spark, [sale(IDS[0])]), f"{scratch}/landed")
    nobody = spark.createDataFrame([], "customerId string")
    erasure.erase_customers(spark, f"{scratch}/landed", f"{scratch}/same", nobody)
    assert offsets(spark, f"{scratch}/same") == [0]
    erasure.erase_customers(spark, f"{scratch}/same", f"{scratch}/none", spark.createDataFrame([(IDS[0],)], "customerId string"))
    assert offsets(spark, f"{scratch}/none") == []
    sinks.land_records(spark, envelopes(spark, [sale(IDS[0]), sale(IDS[1])]), f"{scratch}/none")
    assert offsets(spark, f"{scratch}/none") == [1]


def test_large_tables_are_erased_by_more_tasks(spark, scratch, monkeypatch):
    sinks.land_records(spark, envelopes(spark, [sale(IDS[k % 2]) for k in range(100)]), f"{scratch}/landed")
    dealt, deal_out = [], sinks.deal_out
    monkeypatch.setattr(sinks, "deal_out", lambda *given: dealt.append(deal_out(*given)) or dealt[-1])
    erasure.erase_customers(spark, f"{scratch}/landed", f"{scratch}/kept", spark.createDataFrame([(IDS[0],)], "customerId string"), task_bytes=1000)
    assert offsets(spark, f"{scratch}/kept") == list(range(1, 100, 2))
    assert [d.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions")) for d in dealt] == [True]
