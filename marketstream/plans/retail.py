"""Batch jobs over the purchase feed (the ``transactions`` topic files)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketstream.operators import also_bought as basket_ops, card_audit, correlation, forecast, retail, rewards, segments, store_hops
from marketstream.sources import codec
from marketstream.session import reliable_checkpoint
from marketstream.sources.tables import read_table, spread_if_narrow

# The day that the sales forecast is made for unless another is given.
FORECAST_DAY = dt.date(2026, 3, 8)


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return spread_if_narrow(read_table(spark, base, "purchase_feed"))


def _masked(spark: SparkSession, base: str) -> DataFrame:
    return codec.masked_purchases(_feed(spark, base))


def decode_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Typed purchase per distinct feed record that decodes.

    Envelope copies are identical rows, so with every column kept a
    whole-row ``distinct`` (a hash aggregate) removes them; it is cheaper here
    than keeping the first row per record id, which needs a sort aggregate.
    """
    decoded = codec.decode_purchases(_feed(spark, base), dedup=None)
    return decoded.distinct().drop("topic")


def quarantine_bad_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Feed records that cannot become a masked purchase, with the reason."""
    return codec.quarantine(_feed(spark, base))


def encode_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Masked purchases back on the wire as UTF-8 JSON."""
    return codec.encode_purchases(_masked(spark, base))


def mask_cards(spark: SparkSession, base: str) -> DataFrame:
    return _masked(spark, base).select("partition", "offset", "creditCardNumber")


def price_filter(spark: SparkSession, base: str) -> DataFrame:
    return retail.price_filter(_masked(spark, base))


def purchase_patterns(spark: SparkSession, base: str) -> DataFrame:
    return retail.purchase_patterns(_masked(spark, base))


def purchase_rewards(spark: SparkSession, base: str) -> DataFrame:
    return retail.purchase_rewards(_masked(spark, base))


def branch_departments(spark: SparkSession, base: str) -> DataFrame:
    return retail.branch_departments(_masked(spark, base)).select(
        "partition", "offset", "branch", "customerId")


def card_format_check(spark: SparkSession, base: str) -> DataFrame:
    return retail.card_format_check(codec.decode_purchases(_feed(spark, base)))


def running_rewards(spark: SparkSession, base: str) -> DataFrame:
    """Balances after every purchase.

    The few columns the balances need are decoded once and kept in the
    shared checkpoint folder, which both the sliced scan and its per-slice
    totals read; envelope copies are dropped inside the scan's own exchange
    rather than by a separate shuffle.
    """
    masked = codec.masked_purchases(_feed(spark, base), dedup=None)
    narrow = reliable_checkpoint(masked.select(
        *rewards.RECORD_ID, "timestamp", "firstName", "lastName", "price", "quantity"))
    return rewards.running_rewards(narrow, copies=rewards.RECORD_ID)


def rewards_balances(spark: SparkSession, base: str) -> DataFrame:
    """Balance per name key over the whole feed (the batch form of the table)."""
    return rewards.reward_balances(_masked(spark, base))


def reward_leaderboard(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return rewards.reward_leaderboard(rewards.reward_balances(_masked(spark, base)), n)


def namesake_reward_keys(spark: SparkSession, base: str) -> DataFrame:
    return rewards.namesake_reward_keys(_masked(spark, base))


def _branch_rows(spark: SparkSession, base: str) -> DataFrame:
    """Coffee and electronics purchases (narrow columns, envelope copies still
    in), decoded once and kept in the shared checkpoint folder for the
    several readers in the correlation jobs below."""
    masked = codec.masked_purchases(_feed(spark, base), dedup=None)
    return reliable_checkpoint(correlation.branch_purchases(masked))


def correlated_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Pairs; envelope copies are dropped inside the join's exchange."""
    return correlation.correlated_purchases(_branch_rows(spark, base), drop_copies=True)


def correlated_purchases_outer(spark: SparkSession, base: str) -> DataFrame:
    """Pairs plus lone branch purchases.  Both join sides and both lone-row
    checks read the checkpointed branch rows, each once, instead of decoding
    the feed several times."""
    masked = codec.masked_purchases(_feed(spark, base), dedup=None)
    return correlation.correlated_purchases_outer(
        reliable_checkpoint(codec.dedup_records(correlation.branch_purchases(masked))))


def hourly_correlated_pairs(spark: SparkSession, base: str) -> DataFrame:
    return correlation.hourly_correlated_pairs(
        correlation.correlated_purchases(_branch_rows(spark, base), drop_copies=True))


def zip_item_sales(spark: SparkSession, base: str) -> DataFrame:
    return retail.zip_item_sales(retail.purchase_patterns(_masked(spark, base)))


def store_department_sales(spark: SparkSession, base: str) -> DataFrame:
    return retail.store_department_sales(_masked(spark, base))


def late_purchase_report(spark: SparkSession, base: str,
                         delay_seconds: int = 35 * 60) -> DataFrame:
    return retail.late_purchases(codec.decode_purchases(_feed(spark, base)), delay_seconds)


def electronics_attach_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of electronics purchases with a coffee purchase by the same
    customer within 20 minutes, per UTC day and store."""
    return correlation.electronics_attach_rate(codec.dedup_records(_branch_rows(spark, base)))


def customer_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: purchases, late arrivals (over 35 minutes) and worst lateness."""
    return retail.customer_lateness_profile(codec.decode_purchases(_feed(spark, base)))


def card_on_file_check(spark: SparkSession, base: str) -> DataFrame:
    """Purchases paid with a card that the customer hadn't registered at that time."""
    return card_audit.card_on_file_check(codec.decode_purchases(_feed(spark, base)), read_table(spark, base, "members"))


def multi_store_alerts(spark: SparkSession, base: str, span_seconds: int = 10 * 60) -> DataFrame:
    """Purchases by customers who were at another store shortly before."""
    return store_hops.multi_store_alerts(reliable_checkpoint(_masked(spark, base).select(
        "partition", "offset", "customerId", "storeId", "purchaseDate")), span_seconds)


def also_bought(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """For every item, the ``n`` items whose buyers overlap most with its own."""
    return basket_ops.also_bought(codec.masked_purchases(_feed(spark, base), dedup=None), n)


def sales_forecast(spark: SparkSession, base: str, day: dt.date = FORECAST_DAY) -> DataFrame:
    """Purchases to expect per store and hour of ``day``, beside the actual ones."""
    return forecast.sales_forecast(reliable_checkpoint(_masked(spark, base).select("storeId", "purchaseDate")), day)


def customer_segments(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Customers in ``k`` groups by how recently, how often and for how much they buy."""
    return segments.customer_segments(_masked(spark, base), k)


def audit_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    return retail.audit_daily_counts(_masked(spark, base))


def employee_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows of the watched employee (the batch form of the audit log)."""
    return retail.employee_audit(_masked(spark, base))


def purchase_branch_rows(spark: SparkSession, base: str) -> DataFrame:
    """Branch rows keyed by customer id with the masked purchase as JSON."""
    return retail.branch_records(_masked(spark, base))
