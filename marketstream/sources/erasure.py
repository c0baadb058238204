"""Erase customers from a landed topic table, records that can't be decoded included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketstream.schemas import ENVELOPE_SCHEMA
from marketstream.sources import codec, sinks
from marketstream.sources.topics import RECORD_ID

LANDED_SCHEMA = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, timestampType INT, day DATE"


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """Records of a table landed by day."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table)


def _ids_within(data: Column) -> Column:
    """Every run of ten ASCII digits in some bytes, overlapping ones too, whatever the other bytes are."""
    text = F.decode(data, "ISO-8859-1")
    return F.coalesce(F.regexp_extract_all(text, F.lit("(?=([0-9]{10}))"), F.lit(1)), F.array().cast("array<string>"))


def records_of(landed: DataFrame, customers: DataFrame) -> DataFrame:
    """Ids of the records that name one of ``customers`` (customerId, ten digits each).

    A record names a customer if it decodes to a purchase of theirs, or if the id
    stands anywhere in the bytes of its key or value.
    """
    named = landed.select(*RECORD_ID, F.explode(F.array_distinct(F.concat(_ids_within(F.col("key")), _ids_within(F.col("value"))))).alias("customerId"))
    # Only an escaped id is missing from the bytes, so other records needn't be decoded.
    escaped = landed.select(*ENVELOPE_SCHEMA.names).where(F.locate("\\u", F.decode("value", "ISO-8859-1")) > 0)
    decoded = codec.decode_purchases(escaped, dedup=None).select(*RECORD_ID, "customerId")
    return named.unionByName(decoded).join(customers.select("customerId").distinct(), "customerId", "left_semi").select(*RECORD_ID).distinct()


def erase_customers(spark: SparkSession, table: str, target: str, customers: DataFrame, task_bytes: int = sinks.TASK_BYTES) -> None:
    """Write the landed ``table`` to the new folder ``target`` without the records of ``customers``.

    ``target`` takes the place of ``table``, whose folder can be deleted once nobody
    reads it.  It lists the ids of all erased records, nothing else of them, so that
    landing the same feed again doesn't bring them back.  No task gets much more than
    ``task_bytes`` of payload.
    """
    landed = read_landed(spark, table)
    erased = records_of(landed, customers)
    if sinks.exists(spark, f"{table}/{sinks.ERASED}"):
        erased = erased.unionByName(spark.read.parquet(f"{table}/{sinks.ERASED}")).distinct()
    # The list is written first, as a landing may follow as soon as the records are there.
    erased.write.parquet(f"{target}/{sinks.ERASED}")
    payload = landed.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    kept = sinks.deal_out(landed, payload, task_bytes).join(spark.read.parquet(f"{target}/{sinks.ERASED}"), RECORD_ID, "left_anti").select(*landed.columns)
    kept.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(target)
