"""Size-dependent plan choices: broadcast only under a checked row count, and
spread a scan only when it has fewer splits than cores."""

from marketstream.operators.enrichment import broadcast_if_small
from marketstream.sources.tables import spread_if_narrow


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_row_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_small(small, 100), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(broadcast_if_small(big, 100), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_spread_only_narrow_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 100, numPartitions=1)
    wide = spark.range(0, 100, numPartitions=cores * 2)
    assert spread_if_narrow(narrow).rdd.getNumPartitions() == cores
    assert spread_if_narrow(wide) is wide
