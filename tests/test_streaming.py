"""Streams equal batch: input split over several files, read one file per
micro-batch, with a stop and a restart from the checkpoint in between."""

import os
import time

import pytest
from pyspark.sql import functions as F, Window
from marketstream.schemas import ENVELOPE_SCHEMA, TRADE_SCHEMA
from marketstream.sources import codec, sinks
from marketstream.sources.tables import read_table
from marketstream.streaming import jobs
from tests.builders import at, envelopes, purchase
from tests.compare import spark_rows
from tests.test_retail_scenario import ROWS


def split_files(df, order_col, folder, parts=3):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(folder, f"part{i}"))
        time.sleep(1.1)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def staged_source(spark, folder, schema):
    """A stream over ``folder/live``, to which files are moved in stages."""
    live = os.path.join(folder, "live")
    os.makedirs(live, exist_ok=True)
    return live, spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(live)


def stage(src_folder, live, i):
    for name in sorted(os.listdir(os.path.join(src_folder, f"part{i}"))):
        if name.endswith(".parquet"):
            os.link(os.path.join(src_folder, f"part{i}", name), os.path.join(live, f"{i}-{name}"))
    time.sleep(1.1)


def landed(spark, source, folder):
    """Land what ``source`` has now, and stream the landed table file by file."""
    table = os.path.join(folder, "landed")
    run(jobs.land_purchase_feed(source, table, os.path.join(folder, "landing"), available_now=True))
    return spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", "20").parquet(table)


def test_landing_starts_again_after_a_crash_before_the_first_commit(spark, scratch):
    table = os.path.join(scratch, "table")
    os.makedirs(os.path.join(table, "_temporary"))
    rows = envelopes(spark, [b"{}", b"{}"])
    sinks.land_records(spark, rows, table)
    sinks.land_records(spark, rows, table)
    assert spark.read.parquet(table).count() == 2


@pytest.mark.parametrize("lateness,pairs", [("1 day", {(0, 1), (0, 3)}), ("1 minute", {(0, 1)})])
def test_correlation_lateness(spark, scratch, lateness, pairs):
    values = [purchase(f, last, cid, dept, item, q, p, t)
              for _, cid, f, last, dept, item, q, p, t in ROWS]
    env = envelopes(spark, values)
    for i, offsets in enumerate([(0, 1), (2,), (3, 4, 5, 6)], start=1):
        env.where(F.col("offset").isin(*offsets)).coalesce(1).write.parquet(
            os.path.join(scratch, f"part{i}"))
    live, _ = staged_source(spark, scratch, ENVELOPE_SCHEMA)
    for i in (1, 2, 3):
        stage(scratch, live, i)
    source = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(live)
    out = os.path.join(scratch, "pairs")
    queries = jobs.purchase_correlation(source, out, os.path.join(scratch, "branches"),
                                        os.path.join(scratch, "ck"), lateness=lateness,
                                        available_now=True)
    for q in queries:
        run(q)
    got = {(r["coffee_offset"], r["electronics_offset"]) for r in spark.read.parquet(out).collect()}
    assert got == pairs


def test_landing_is_idempotent(spark, base, scratch):
    feed = read_table(spark, base, "purchase_feed")
    table = os.path.join(scratch, "landed")
    for attempt in range(2):
        source = spark.readStream.schema(ENVELOPE_SCHEMA).option(
            "pathGlobFilter", "purchase_feed.parquet").parquet(base)
        run(jobs.land_purchase_feed(source, table, os.path.join(scratch, f"ck{attempt}"),
                                    available_now=True))
    landed = spark.read.parquet(table)
    assert landed.count() == feed.dropDuplicates(["topic", "partition", "offset"]).count()
    assert landed.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_fanout_records_equal_batch_rows(spark, base, scratch):
    import json

    from marketstream.operators import retail
    from marketstream.plans.streams import stream_table

    out = os.path.join(scratch, "outputs")
    run(jobs.retail_fanout(stream_table(spark, base, "purchase_feed"), out,
                           os.path.join(scratch, "ck"), available_now=True))
    masked = codec.masked_purchases(read_table(spark, base, "purchase_feed"))
    branched = retail.branch_departments(masked).select("partition", "offset", "branch", "customerId")
    expected = {
        "purchases": retail.price_filter(masked),
        "patterns": retail.purchase_patterns(masked),
        "rewards": retail.purchase_rewards(masked),
        "coffee": branched.where("branch = 'coffee'"),
        "electronics": branched.where("branch = 'electronics'"),
        "audit": retail.employee_audit(masked),
    }
    fmt = "MMM d, yyyy h:mm:ss a"
    for name, df in expected.items():
        texts = df.select("partition", "offset", *[
            F.date_format(c, fmt).alias(c) if t == "timestamp" else F.col(c)
            for c, t in df.dtypes if c not in ("partition", "offset")])
        want = {(r["partition"], r["offset"]): {k: v for k, v in r.asDict().items()
                                                if k not in ("partition", "offset") and v is not None}
                for r in texts.collect()}
        written = spark.read.parquet(os.path.join(out, "outputs")).where(F.col("output") == name)
        got = {(r["partition"], r["offset"]): json.loads(r["record"]) for r in written.collect()}
        assert set(got) == set(want), name
        for k, record in got.items():
            for field, value in want[k].items():
                if isinstance(value, float):
                    assert record[field] == pytest.approx(value, nan_ok=True), (name, field)
                else:
                    assert record[field] == value, (name, field)
            assert set(record) == set(want[k]), name


def test_session_stream_equals_batch(spark, base, scratch):
    import datetime as dt

    from marketstream.operators import sessions

    trades_df = read_table(spark, base, "stock_trades")
    last = trades_df.agg(F.max("transactionTimestamp")).first()[0]
    # A made-up trade ten days after the last one moves event time past every session.
    sentinel = spark.createDataFrame(
        [(0, "ZZZZ", "x", "y", 1, 1.0, "sentinel", last + dt.timedelta(days=10), True)],
        TRADE_SCHEMA)
    folder = os.path.join(scratch, "trades")
    trades_df.unionByName(sentinel).coalesce(1).write.parquet(folder)
    source = spark.readStream.schema(TRADE_SCHEMA).parquet(folder)
    out = os.path.join(scratch, "sessions")
    run(jobs.session_trade_totals(source, out, os.path.join(scratch, "ck"), 30 * 60,
                                  available_now=True))
    got = spark.read.parquet(out).where("customerId <> 'sentinel'")
    want = sessions.session_trade_totals(trades_df, 30 * 60)
    assert spark_rows(got, want.columns) == spark_rows(want, want.columns)
