"""Jobs that run as streams or own a durable table.

Each reads its input folder as a stream (or batch), runs until the input
available now is processed, writes below a fresh folder under
``spark.checkpoint.dir`` and returns the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketstream.operators import history, member_history, price_bars, retail, rewards as reward_ops, trades as trade_ops
from marketstream.operators.price_alerts import ALERT_SCHEMA
from marketstream.plans import trades as trade_plans
from marketstream.schemas import PURCHASE_COLUMNS, TABLE_SCHEMAS
from marketstream.session import run_dir
from marketstream.sources import codec, erasure, sinks
from marketstream.sources.console import labelled_lines
from marketstream.sources.tables import read_table, spread_if_narrow, table_path
from marketstream.streaming import jobs, publishing

# Alerts: percent off the rolling average in price or volume, and the time without another alert.
PRICE_GAP, SHARE_GAP, QUIET_SECONDS = 5.01, 90.01, 3600


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``base`` (a file or a folder)."""
    path = table_path(base, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if sinks.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return spread_if_narrow(read_table(spark, base, "purchase_feed"))


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete ``v=<batch>`` publication in ``folder``."""
    return spark.read.parquet(f"{folder}/v={sinks.latest_id(spark, folder, 'v=')}")


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def land_purchase_feed(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "land_purchase_feed")
    _finish(jobs.land_purchase_feed(stream_table(spark, base, "purchase_feed"),
                                    f"{out}/table", f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/table").select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "day")


def erase_customers(spark: SparkSession, base: str, customers: DataFrame | None = None) -> DataFrame:
    """The landed feed without the records of ``customers`` (default: members whose id ends in 7).

    The table with these records, which this run made, is deleted.
    """
    out = run_dir(spark, "erase_customers")
    _landed_feed(spark, base, out)
    if customers is None:
        customers = read_table(spark, base, "members").where("customerId like '%7'").select("customerId")
    erasure.erase_customers(spark, f"{out}/landed", f"{out}/kept", customers)
    sinks.delete_folder(spark, f"{out}/landed")
    return erasure.read_landed(spark, f"{out}/kept")


def _landed_feed(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Land the purchase feed, each record once, and stream the landed table."""
    _finish(jobs.land_purchase_feed(stream_table(spark, base, "purchase_feed"),
                                    f"{out}/landed", f"{out}/landing", available_now=True))
    return spark.readStream.schema(TABLE_SCHEMAS["purchase_feed"]).parquet(f"{out}/landed")


def retail_fanout(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "retail_fanout")
    _finish(jobs.retail_fanout(_landed_feed(spark, base, out), f"{out}/fanout",
                               f"{out}/checkpoint", available_now=True))
    outputs = ["purchases", "patterns", "rewards", "coffee", "electronics", "audit"]
    return (spark.read.parquet(f"{out}/fanout/outputs")
            .where(F.col("output").isin(outputs))
            .select("output", "partition", "offset", "key", "record"))


def loyalty_rewards(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "loyalty_rewards")
    _finish(jobs.loyalty_rewards(_landed_feed(spark, base, out), f"{out}/rewards",
                                 f"{out}/checkpoint", available_now=True))
    schema = ("partition INT, offset BIGINT, customerId STRING, purchaseTotal DOUBLE, "
              "totalRewardPoints BIGINT, currentRewardPoints INT, daysFromLastPurchase INT")
    return spark.read.schema(schema).json(f"{out}/rewards").drop("batch")


def purchase_correlation(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "purchase_correlation")
    _finish(*jobs.purchase_correlation(_landed_feed(spark, base, out),
                                       f"{out}/pairs", f"{out}/branches", f"{out}/checkpoint",
                                       available_now=True))
    return spark.read.parquet(f"{out}/pairs")


def publish_topics(spark: SparkSession, base: str) -> DataFrame:
    """Send the outputs of the fan-out, loyalty and correlation jobs to topic
    files, print them, and return what was sent."""
    out = run_dir(spark, "publish_topics")
    feed = _landed_feed(spark, base, out)

    def outlet(job: str) -> publishing.Outlet:
        return publishing.Outlet(job, f"{out}/topics")
    _finish(publishing.publish_fanout(feed, outlet("fanout"), f"{out}/fanout", available_now=True),
            publishing.publish_loyalty(feed, outlet("loyalty"), f"{out}/loyalty", available_now=True),
            *publishing.publish_correlation(feed, outlet("correlation"), f"{out}/correlation", available_now=True))
    return spark.read.parquet(f"{out}/topics").select("job", "topic", "partition", "offset", "key", "value")


def purchase_history_table(spark: SparkSession, base: str) -> DataFrame:
    """Every sale once, from a table kept by day."""
    out = run_dir(spark, "purchase_history_table")
    _finish(jobs.purchase_history(_landed_feed(spark, base, out), f"{out}/history", f"{out}/checkpoint", available_now=True))
    schema = history.sale_rows(codec.masked_purchases(read_table(spark, base, "purchase_feed"))).schema
    return sinks.read_days(spark, f"{out}/history", schema).select("day", "first.partition", "first.offset", *PURCHASE_COLUMNS, "copies")


def price_bars_stream(spark: SparkSession, base: str, width_seconds: int = trade_plans.BAR_SECONDS) -> DataFrame:
    """Price bars kept current from the trade stream."""
    out = run_dir(spark, "price_bars_stream")
    _finish(jobs.bars(stream_table(spark, base, "stock_trades"), f"{out}/bars", f"{out}/checkpoint", width_seconds, available_now=True))
    return price_bars.finished_bars(sinks.read_keyed(spark, f"{out}/bars", price_bars.merge_bars))


def rewards_balance_table(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "rewards_balance_table")
    _finish(jobs.rewards_balance_table(_landed_feed(spark, base, out),
                                       f"{out}/balances", f"{out}/checkpoint",
                                       available_now=True))
    return sinks.read_keyed(spark, f"{out}/balances", reward_ops.fold_balances)


def share_volume_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "share_volume_totals_stream")
    _finish(jobs.share_volume_rankings(stream_table(spark, base, "stock_trades"),
                                       f"{out}/totals", f"{out}/ranking", f"{out}/checkpoint",
                                       available_now=True))
    return sinks.read_keyed(spark, f"{out}/totals", sinks.latest_by_batch(["symbol"])).select(
        "symbol", "shares", "industry")


def top_share_volumes_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "top_share_volumes_stream")
    _finish(jobs.share_volume_rankings(stream_table(spark, base, "stock_trades"),
                                       f"{out}/totals", f"{out}/ranking", f"{out}/checkpoint",
                                       available_now=True))
    return latest_version(spark, f"{out}/ranking")


def symbol_trade_summary_stream(spark: SparkSession, base: str,
                                buy_sector: str = trade_plans.DEFAULT_BUY_SECTOR) -> DataFrame:
    out = run_dir(spark, "symbol_trade_summary_stream")
    _finish(jobs.symbol_trade_summaries(stream_table(spark, base, "stock_trades"),
                                        f"{out}/summary", f"{out}/checkpoint", buy_sector,
                                        available_now=True))
    return sinks.read_keyed(spark, f"{out}/summary", sinks.latest_by_batch(["tickerSymbol"]))


def rolling_performance_stream(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "rolling_performance_stream")
    _finish(jobs.rolling_performance(stream_table(spark, base, "stock_trades"), f"{out}/stats",
                                     f"{out}/checkpoint", available_now=True))
    return spark.read.parquet(f"{out}/stats").drop("batch")


def performance_alerts(spark: SparkSession, base: str, price_gap: float = PRICE_GAP, share_gap: float = SHARE_GAP,
                       quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Alerts on trades far from their symbol's rolling average, sent while trades stream in."""
    out = run_dir(spark, "performance_alerts")
    _finish(jobs.performance_alerts(stream_table(spark, base, "stock_trades"), f"{out}/alerts", f"{out}/checkpoint",
                                    price_gap, share_gap, quiet_seconds, available_now=True))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").drop("batch")


def latest_quotes_table(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "latest_quotes")
    _finish(jobs.latest_quotes(stream_table(spark, base, "quote_feed"), f"{out}/quotes",
                               f"{out}/checkpoint", available_now=True))
    return sinks.read_keyed(spark, f"{out}/quotes", sinks.latest_by_batch(["symbol"]))


def member_names_table(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the current display names into the keyed customer-name lookup."""
    table = f"{run_dir(spark, 'member_names_table')}/names"
    versions = trade_ops.fold_member_names(trade_ops.member_versions(read_table(spark, base, "members")))
    sinks.merge_batch(table, versions, 0)
    return sinks.read_keyed(spark, table, trade_ops.fold_member_names).drop("updatedAt")


def member_history_table(spark: SparkSession, base: str) -> DataFrame:
    """Merge the member versions into the stored ones and read each with its period."""
    table = f"{run_dir(spark, 'member_history_table')}/versions"
    sinks.merge_batch(table, member_history.masked_versions(read_table(spark, base, "members")), 0)
    return member_history.with_periods(sinks.read_keyed(spark, table, member_history.merge_versions))


def company_names_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the symbol-to-company lookup, clustered and sorted by symbol."""
    table = f"{run_dir(spark, 'company_names_table')}/companies"
    names = trade_ops.company_names(read_table(spark, base, "listed_companies"))
    names.sort("symbol").write.parquet(table)
    return spark.read.parquet(table)


def customer_totals_upsert(spark: SparkSession, base: str, cutoff: int | None = None) -> DataFrame:
    """Stored totals up to ``cutoff`` (default: the median seq), merged with the
    totals of later trades; the merge runs twice to show it is idempotent."""
    trades = read_table(spark, base, "stock_trades")
    if cutoff is None:
        cutoff = trades.agg(F.percentile_approx("seq", 0.5).alias("m")).first()["m"]
    table = f"{run_dir(spark, 'customer_totals_upsert')}/totals"
    stored = trade_ops.customer_trade_totals(trades.where(F.col("seq") <= cutoff))
    new = trade_ops.customer_trade_totals(trades.where(F.col("seq") > cutoff))
    sinks.merge_batch(table, stored.drop("averagePrice"), 0)
    sinks.merge_batch(table, new.drop("averagePrice"), 1)
    sinks.merge_batch(table, new.drop("averagePrice"), 1)
    return sinks.read_keyed(spark, table, trade_ops.fold_trade_totals)


def employee_audit_log(spark: SparkSession, base: str) -> DataFrame:
    """Append the watched employee's sales to the audit table."""
    table = f"{run_dir(spark, 'employee_audit_log')}/audit"
    masked = codec.masked_purchases(_feed(spark, base))
    sinks.append_rows(retail.employee_audit(masked), table)
    return spark.read.parquet(table)


def colocate_by_customer(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Write masked purchases into ``n`` customer partitions (``target=<i>``)."""
    folder = f"{run_dir(spark, 'colocate_by_customer')}/customer_transactions"
    masked = codec.masked_purchases(_feed(spark, base))
    placed = masked.withColumn("target", retail.colocation_target(n)).drop("topic")
    # A busy customer's partition is large: it is spread over several files.
    placed.hint("rebalance", "target").write.partitionBy("target").parquet(folder)
    return spark.read.parquet(folder).select(
        "partition", "offset", "customerId", F.col("target").cast("int"))


def purchase_branch_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Write each department branch, keyed by customer id, to its own folder."""
    out = run_dir(spark, "purchase_branch_outputs")
    records = retail.branch_records(codec.masked_purchases(_feed(spark, base)))
    records.write.partitionBy("output").parquet(out)
    return spark.read.parquet(out).select("output", "partition", "offset", "key", "record")


def labelled_print(spark: SparkSession, base: str) -> DataFrame:
    """The purchases output as printed lines ``[purchases]: key, value``."""
    masked = codec.masked_purchases(_feed(spark, base))
    filtered = retail.price_filter(masked)
    return labelled_lines(filtered, F.lit("purchases"), F.col("key"), codec.purchase_json(filtered))


def processing_time_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Masked purchases stamped with the time the job processed them."""
    masked = codec.masked_purchases(_feed(spark, base))
    return retail.stamp_processing_time(masked.drop("topic"))
