"""Streaming jobs.  Each takes a streaming DataFrame (see
:func:`marketstream.sources.topics.read_topic`), output folders and a
checkpoint folder, and returns the started query.

Restarting a job with the same checkpoint resumes where it stopped: source
offsets, operator state and the batch ids that keyed sinks use are all in
the checkpoint.

The purchase jobs expect each topic record once, however late it comes: let
``land_purchase_feed`` drop the copies and stream the table that it lands.
Running balances follow the order in which records reach that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketstream.operators import correlation, history, price_alerts, price_bars, ranking, retail, rewards as reward_ops, rolling
from marketstream.operators import trades as trade_ops
from marketstream.operators.ordered import HOT_ROWS
from marketstream.operators.sessions import session_label
from marketstream.functions.cards import mask_card
from marketstream.sources import codec, sinks


def _skip(batch: DataFrame) -> bool:
    """True for a micro-batch without rows (Spark runs such batches to move
    the watermark); per-batch sinks then have nothing to write."""
    return batch.isEmpty()


#: Rows of a micro-batch that one task of a shuffle should get at most.
TASK_ROWS = 200_000


def _widen_shuffles(batch: DataFrame, task_rows: int = TASK_ROWS) -> None:
    """Let the shuffles of a large, persisted micro-batch have more tasks than
    usual; the setting holds in the session of this stream only."""
    conf, name = batch.sparkSession.conf, "spark.sql.shuffle.partitions"
    conf.set(name, str(max(int(conf.get(name)), batch.count() // task_rows + 1)))


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --------------------------------------------------------------- purchases

def land_purchase_feed(envelopes: DataFrame, table: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Land raw topic records, unchanged, in a table partitioned by UTC day,
    each (topic, partition, offset) once."""
    def land(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        sinks.land_records(batch.sparkSession, batch, table)
    return _start(envelopes.writeStream.foreachBatch(land), checkpoint, available_now)


DEFAULT_OUTPUTS = {"purchases": "purchases", "patterns": "patterns", "rewards": "rewards",
                   "coffee": "coffee", "electronics": "electronics", "audit": "audit",
                   "quarantine": "quarantine"}


def fanout_rows(masked: DataFrame) -> dict[str, DataFrame]:
    """Each output of the retail job as (partition, offset, key, record) rows.

    ``record`` is the JSON of the output's own row (price-filtered purchase,
    pattern, reward, branch routing, audit entry) without partition and
    offset; ``key`` is the purchase time in epoch ms for ``purchases`` only.
    """
    def rows(df: DataFrame, keyed: bool = False) -> DataFrame:
        fields = [c for c in df.columns if c not in ("partition", "offset")]
        key_col = F.col("key") if keyed else F.lit(None).cast("long")
        return df.select("partition", "offset", key_col.alias("key"), codec.row_json(fields).alias("record"))

    branched = retail.branch_departments(masked).select("partition", "offset", "branch",
                                                        "customerId")
    out = {
        "purchases": rows(retail.price_filter(masked), keyed=True),
        "patterns": rows(retail.purchase_patterns(masked)),
        "rewards": rows(retail.purchase_rewards(masked)),
        "audit": rows(retail.employee_audit(masked)),
    }
    for branch in ("coffee", "electronics"):
        out[branch] = rows(branched.where(F.col("branch") == branch))
    return out


def retail_fanout(envelopes: DataFrame, out_dir: str, checkpoint: str,
                  outputs: dict[str, str] | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Decode and mask each purchase once per micro-batch, then write all
    outputs in one pass to ``<out_dir>/outputs/output=<name>/batch=<id>`` (the
    audit table is the ``audit`` output, appended batch by batch) and
    quarantine bad records to ``<out_dir>/<quarantine name>/batch=<id>``.

    Only the folders of the current batch are replaced, so a replayed batch
    overwrites its own rows instead of adding them again.
    """
    names = {**DEFAULT_OUTPUTS, **(outputs or {})}
    parsed = codec.parse_purchases(envelopes)

    def write(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        batch = batch.persist()
        good = batch.where(F.col("status").isNull()).withColumn(
            "creditCardNumber", mask_card(F.col("creditCardNumber"))) \
            .select("topic", *codec.DECODED_COLUMNS)
        rows = None
        for name, df in fanout_rows(good).items():
            tagged = df.withColumn("output", F.lit(names[name]))
            rows = tagged if rows is None else rows.unionByName(tagged)
        sinks.replace_batch_partitions(rows, f"{out_dir}/outputs", batch_id, ["output"])
        bad = batch.where(F.col("status").isNotNull()).select(
            "partition", "offset", "timestamp", F.col("status").alias("reason"))
        sinks.write_batch_output(bad, f"{out_dir}/{names['quarantine']}", batch_id)
        batch.unpersist()
    return _start(parsed.writeStream.foreachBatch(write), checkpoint, available_now)


def loyalty_rewards(envelopes: DataFrame, out_dir: str, checkpoint: str,
                    compact_every: int | None = 100, hot_rows: int = HOT_ROWS,
                    available_now: bool = False) -> StreamingQuery:
    """Running reward balance per name key, written as JSON to ``<out_dir>/batch=<id>``.

    Each micro-batch is scanned like a table (see
    :mod:`marketstream.operators.ordered`) and goes on from the balances before
    it, a keyed table in the checkpoint folder.  Balances never expire.
    """
    masked = _masked_stream(envelopes).select(
        "partition", "offset", "timestamp", "firstName", "lastName", "price", "quantity", "purchaseDate")

    def write(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        batch = batch.persist()
        _widen_shuffles(batch)
        rows = continue_balances(batch, f"{checkpoint}/balances", batch_id, compact_every, hot_rows=hot_rows)
        sinks.write_batch_output(rows, out_dir, batch_id, "json")
        batch.unpersist()
    return _start(masked.writeStream.foreachBatch(write), checkpoint, available_now)


def continue_balances(batch: DataFrame, table: str, batch_id: int, compact_every: int | None = 100,
                      **options) -> DataFrame:
    """The running rewards of a micro-batch, after adding its points to the balances in ``table``."""
    before = sinks.keyed_before(batch.sparkSession, table, reward_ops.fold_balances, batch_id)
    _merge_and_compact(table, reward_ops.reward_balances(batch), batch_id, reward_ops.fold_balances, compact_every)
    return reward_ops.continue_rewards(batch, before, **options)


def _masked_stream(envelopes: DataFrame) -> DataFrame:
    return codec.masked_purchases(envelopes, dedup=None)


def branch_envelopes(envelopes: DataFrame, *branches: str) -> DataFrame:
    """The records that may be purchases of ``branches``; the others needn't be decoded."""
    found = [codec.may_hold(F.col("value"), department) for name, department in retail.DEFAULT_BRANCHES if name in branches]
    return envelopes.where(reduce(Column.__or__, found))


def purchase_pairs(envelopes: DataFrame, lateness: str = "1 day",
                   window_seconds: int = correlation.WINDOW_SECONDS) -> DataFrame:
    """Coffee and electronics purchases joined as two event-time streams.

    Both sides carry a watermark on purchaseDate with the lateness allowance, so
    join state is dropped once no partner can arrive.  Each side decodes only the
    records that may belong to it.
    """
    coffee, electronics = [
        _masked_stream(branch_envelopes(envelopes, branch))
        .where(F.col("purchaseDate").isNotNull() & (retail.route_column() == branch))
        .withWatermark("purchaseDate", lateness) for branch in ("coffee", "electronics")]
    return correlation.correlated_purchases(coffee, window_seconds, electronics=electronics)


def purchase_correlation(envelopes: DataFrame, pairs_dir: str, branches_dir: str,
                         checkpoint: str, lateness: str = "1 day",
                         window_seconds: int = correlation.WINDOW_SECONDS,
                         available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Write correlated purchases (see :func:`purchase_pairs`) to ``pairs_dir``; a
    second query writes the two branches keyed by customer id to their own folders."""
    pairs = purchase_pairs(envelopes, lateness, window_seconds)
    pair_query = _start(pairs.writeStream.format("parquet").option("path", pairs_dir),
                        f"{checkpoint}/pairs", available_now)

    def write_branches(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        sinks.replace_batch_partitions(retail.branch_records(batch), branches_dir, batch_id,
                                       ["output"])
    branch_source = _masked_stream(branch_envelopes(envelopes, "coffee", "electronics"))
    branch_query = _start(branch_source.writeStream.foreachBatch(write_branches),
                          f"{checkpoint}/branches", available_now)
    return pair_query, branch_query


def _merge_and_compact(table: str, rows: DataFrame, batch_id: int, fold,
                       compact_every: int | None) -> None:
    sinks.merge_batch(table, rows, batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        sinks.compact(rows.sparkSession, table, fold, batch_id)


def rewards_balance_table(envelopes: DataFrame, table: str, checkpoint: str,
                          compact_every: int | None = 100,
                          available_now: bool = False) -> StreamingQuery:
    """Upsert each micro-batch's balances into the keyed balance table,
    folding the delta log into a snapshot every ``compact_every`` batches."""
    masked = _masked_stream(envelopes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        _merge_and_compact(table, reward_ops.reward_balances(batch), batch_id,
                           reward_ops.fold_balances, compact_every)
    return _start(masked.writeStream.foreachBatch(merge), checkpoint, available_now)


def purchase_history(envelopes: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge each micro-batch's masked purchases into the history, kept by day (see :mod:`marketstream.operators.history`)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        batch = batch.persist()
        _widen_shuffles(batch)
        sinks.merge_days(batch.sparkSession, table, history.sale_rows(batch), history.merge_sales, batch_id)
        batch.unpersist()
    return _start(_masked_stream(envelopes).writeStream.foreachBatch(merge), checkpoint, available_now)


# ------------------------------------------------------------------ trades

def bars(trades: DataFrame, table: str, checkpoint: str, width_seconds: int, compact_every: int | None = 100,
         available_now: bool = False) -> StreamingQuery:
    """Keep partial price bars in a keyed table; a late trade still changes its own bar."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        _merge_and_compact(table, price_bars.partial_bars(batch, width_seconds), batch_id, price_bars.merge_bars, compact_every)
    return _start(trades.writeStream.foreachBatch(merge), checkpoint, available_now)


def share_volume_rankings(trades: DataFrame, totals_table: str, ranking_table: str,
                          checkpoint: str, n: int = 5,
                          compact_every: int | None = 100,
                          available_now: bool = False) -> StreamingQuery:
    """Running share totals per symbol in checkpointed aggregation state.

    After each batch the changed symbols are merged into the keyed
    ``totals_table`` (newest batch wins per symbol) and the whole per-industry
    top-n ranking is republished from it as ``<ranking_table>/v=<batch>``.
    """
    totals = trade_ops.share_volume_totals(trades)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        spark = batch.sparkSession
        newest = sinks.latest_by_batch(["symbol"])
        _merge_and_compact(totals_table, batch, batch_id, newest, compact_every)
        table = sinks.read_keyed(spark, totals_table, newest, batch_id)
        ranked = ranking.top_share_volumes(table, n)
        ranked.write.mode("overwrite").parquet(f"{ranking_table}/v={batch_id}")
    return _start(totals.writeStream.outputMode("update").foreachBatch(publish), checkpoint,
                  available_now)


def symbol_trade_summaries(trades: DataFrame, table: str, checkpoint: str, buy_sector: str,
                           compact_every: int | None = 100,
                           available_now: bool = False) -> StreamingQuery:
    """Per-ticker summary kept current in a keyed table, changed tickers upserted."""
    summary = trade_ops.symbol_trade_summary(trades, buy_sector)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        _merge_and_compact(table, batch, batch_id, sinks.latest_by_batch(["tickerSymbol"]),
                           compact_every)
    return _start(summary.writeStream.outputMode("update").foreachBatch(merge), checkpoint,
                  available_now)


def latest_quotes(quotes: DataFrame, table: str, checkpoint: str,
                  topic: str = trade_ops.TICKER_TABLE_TOPIC,
                  compact_every: int | None = 100,
                  available_now: bool = False) -> StreamingQuery:
    """Current quote per symbol, upserted into a keyed table by symbol."""
    latest = trade_ops.latest_quotes(quotes, topic)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        _merge_and_compact(table, batch, batch_id, sinks.latest_by_batch(["symbol"]), compact_every)
    return _start(latest.writeStream.outputMode("update").foreachBatch(merge), checkpoint,
                  available_now)


def rolling_performance(trades: DataFrame, out_dir: str, checkpoint: str,
                        compact_every: int | None = 100, hot_rows: int = HOT_ROWS,
                        available_now: bool = False) -> StreamingQuery:
    """Rolling 20-trade statistics per trade, written to ``<out_dir>/batch=<id>``.

    Each micro-batch is scanned like a table; the last 20 trades of each symbol
    before it come from a keyed table in the checkpoint folder.
    """
    table, newest = f"{checkpoint}/recent", sinks.latest_by_batch(["symbol"])

    def write(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        recent = sinks.keyed_before(batch.sparkSession, table, newest, batch_id)
        placed = rolling.place_trades(batch, recent, hot_rows=hot_rows).persist()
        _merge_and_compact(table, rolling.last_trades(placed), batch_id, newest, compact_every)
        sinks.write_batch_output(rolling.placed_performance(placed), out_dir, batch_id)
        placed.unpersist()
    return _start(trades.writeStream.foreachBatch(write), checkpoint, available_now)


def performance_alerts(trades: DataFrame, out_dir: str, checkpoint: str, price_gap: float, share_gap: float, quiet_seconds: int,
                       compact_every: int | None = 100, hot_rows: int = HOT_ROWS, available_now: bool = False) -> StreamingQuery:
    """Alerts on striking trades (see :mod:`marketstream.operators.price_alerts`), written to ``<out_dir>/batch=<id>``.

    The last 20 trades and the last alert of each symbol are keyed tables in the
    checkpoint folder, so a batch that runs again gives the same alerts.
    """
    recent_table, sent_table, newest = f"{checkpoint}/recent", f"{checkpoint}/sent", sinks.latest_by_batch(["symbol"])
    time = ["transactionTimestamp"]

    def write(batch: DataFrame, batch_id: int) -> None:
        if _skip(batch):
            return
        spark = batch.sparkSession
        recent = sinks.keyed_before(spark, recent_table, newest, batch_id)
        placed = rolling.place_trades(batch, recent, hot_rows=hot_rows, keep=time).persist()
        _merge_and_compact(recent_table, rolling.last_trades(placed), batch_id, newest, compact_every)
        striking = price_alerts.striking_trades(rolling.placed_performance(placed, keep=time), price_gap, share_gap)
        sent = sinks.keyed_before(spark, sent_table, newest, batch_id)
        sinks.write_batch_output(price_alerts.alerts_after_quiet(striking, sent, quiet_seconds), out_dir, batch_id)
        alerts = spark.read.parquet(f"{out_dir}/batch={batch_id}")
        _merge_and_compact(sent_table, price_alerts.last_alerts(alerts), batch_id, newest, compact_every)
        placed.unpersist()
    return _start(trades.writeStream.foreachBatch(write), checkpoint, available_now)


def session_trade_totals(trades: DataFrame, out_dir: str, checkpoint: str, gap_seconds: int,
                         lateness: str = "2 hours", available_now: bool = False) -> StreamingQuery:
    """Session totals per customer, each emitted once the watermark passes its end.

    Spark's session windows merge events exactly one gap apart; the window
    gap is one microsecond shorter than ``gap`` so that only trades *less*
    than ``gap`` apart share a session, and the end is moved back to last
    trade plus ``gap``.
    """
    ts = F.col("transactionTimestamp")
    price, shares = F.col("sharePrice"), F.col("shares")
    money = F.when(price.isNull() | shares.isNull(), F.lit(0.0)).otherwise(price * shares)
    window = F.session_window(ts, f"{gap_seconds * 1_000_000 - 1} microseconds")
    grouped = (trades.where(F.col("customerId").isNotNull())
               .withWatermark("transactionTimestamp", lateness)
               .groupBy("customerId", window.alias("w"))
               .agg(F.min(ts).alias("sessionStart"), F.max(ts).alias("_last"),
                    F.sum(F.coalesce(shares, F.lit(0)).cast("long")).alias("totalShares"),
                    F.sum(money).alias("totalPrice")))
    out = grouped.select(
        "customerId", "sessionStart",
        (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("sessionEnd"),
        session_label(F.col("customerId"), F.col("sessionStart")).alias("sessionInfo"),
        "totalShares", "totalPrice")
    return _start(out.writeStream.outputMode("append").format("parquet").option("path", out_dir),
                  checkpoint, available_now)
