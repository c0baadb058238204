"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstream.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer splits than cores.

    A file written as one row group can only be read by one task; the JSON
    decoding after it is CPU-bound, so such an input is dealt out round-robin
    first.  A large input already has at least as many splits as cores and is
    returned unchanged (no shuffle).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
