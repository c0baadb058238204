"""Per-purchase projections, filters, routing and their summaries.

Inputs are masked (or, where stated, decoded) purchases from
:mod:`marketstream.sources.codec`, carrying partition and offset of their
source record.  All of these are narrow plans except the grouped summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from marketstream.functions.cards import is_valid_card
from marketstream.functions.money import reward_points
from marketstream.functions.names import name_key
from marketstream.functions.time import epoch_millis, utc_day
from marketstream.schemas import PURCHASE_COLUMNS

# Branch name and the department it takes, tested in this order; the first
# whole-string, case-insensitive match wins and other departments are dropped.
DEFAULT_BRANCHES = (("coffee", "coffee"), ("electronics", "electronics"))
WATCHED_EMPLOYEE = "000000"


def amount(df: DataFrame):
    return F.col("price") * F.col("quantity")


def key_by_time(masked: DataFrame) -> DataFrame:
    """Masked purchases keyed by purchase time in epoch milliseconds."""
    return masked.withColumn("key", epoch_millis(F.col("purchaseDate")))


def key_by_customer(masked: DataFrame) -> DataFrame:
    """Masked purchases keyed by customer id (a null id stays a null key)."""
    return masked.withColumn("key", F.col("customerId"))


def stamp_processing_time(df: DataFrame) -> DataFrame:
    """Add ``processedAt``, the wall-clock time of processing: one value per
    query, or per micro-batch when streaming."""
    return df.withColumn("processedAt", F.current_timestamp())


def price_filter(masked: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Purchases with a unit price strictly above ``threshold`` (NaN never
    passes), keyed by purchase time in epoch milliseconds."""
    price = F.col("price")
    return (key_by_time(masked.where((price > F.lit(threshold)) & ~F.isnan(price)))
            .select("partition", "offset", "key", *PURCHASE_COLUMNS))


def purchase_patterns(masked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Zip code, item, date and amount (price times quantity) of each purchase,
    with the columns ``keep``."""
    return masked.select("partition", "offset", *keep, "zipCode",
                         F.col("itemPurchased").alias("item"),
                         F.col("purchaseDate").alias("date"),
                         amount(masked).alias("amount"))


def with_reward_columns(masked: DataFrame) -> DataFrame:
    """Add the reward record of each purchase (points of this purchase only)."""
    total = amount(masked)
    points = reward_points(total)
    return (masked
            .withColumn("_nameKey", name_key(F.col("lastName"), F.col("firstName")))
            .withColumn("purchaseTotal", total)
            .withColumn("currentRewardPoints", points)
            .withColumn("daysFromLastPurchase", F.lit(0)))


def purchase_rewards(masked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Points earned by each purchase, keyed by the ``last,first`` name key,
    with the columns ``keep``."""
    return with_reward_columns(masked).select(
        "partition", "offset", *keep, F.col("_nameKey").alias("customerId"), "purchaseTotal",
        F.col("currentRewardPoints").cast("long").alias("totalRewardPoints"),
        "currentRewardPoints", "daysFromLastPurchase")


def route_column(branches: Sequence[tuple[str, str]] = DEFAULT_BRANCHES):
    """Branch name of a purchase by department, or null when none matches."""
    dept = F.lower(F.col("department"))
    expr = None
    for name, department in branches:
        test = dept == F.lit(department.lower())
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def branch_departments(masked: DataFrame,
                       branches: Sequence[tuple[str, str]] = DEFAULT_BRANCHES) -> DataFrame:
    """Masked purchases with their ``branch``; unmatched departments are dropped."""
    return masked.withColumn("branch", route_column(branches)).where(F.col("branch").isNotNull())


def branch_records(masked: DataFrame,
                   branches: Sequence[tuple[str, str]] = DEFAULT_BRANCHES) -> DataFrame:
    """Branch side outputs: (output, partition, offset, key, record) with the
    branch name as output, the customer id as key and the masked purchase as
    its wire JSON."""
    from marketstream.sources.codec import purchase_json
    keyed = key_by_customer(branch_departments(masked, branches))
    return keyed.select(F.col("branch").alias("output"), "partition", "offset", "key",
                        purchase_json(keyed).alias("record"))


def employee_audit(masked: DataFrame, employee: str = WATCHED_EMPLOYEE) -> DataFrame:
    """Date, employee and item of purchases rung up by ``employee`` (exact text)."""
    return (masked.where(F.col("employeeId") == F.lit(employee))
            .select("partition", "offset", "purchaseDate", "employeeId", "itemPurchased"))


def colocation_target(n: int):
    """Output partition of a customer: Spark's hash partitioning into ``n``."""
    return F.pmod(F.hash(F.col("customerId")), F.lit(n))


def card_format_check(decoded: DataFrame) -> DataFrame:
    """Per decoded purchase, whether the raw card is dddd-dddd-dddd-dddd."""
    return decoded.select("partition", "offset", "customerId",
                          is_valid_card(F.col("creditCardNumber")).alias("valid"))


def late_purchases(decoded: DataFrame, delay_seconds: int = 35 * 60) -> DataFrame:
    """Purchases whose envelope time exceeds purchaseDate by more than the delay."""
    lateness = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("purchaseDate"))
    return (decoded.where(lateness > F.lit(delay_seconds * 1_000_000))
            .select("partition", "offset", "customerId", "purchaseDate", "timestamp",
                    F.floor(lateness / F.lit(1_000_000)).cast("long").alias("latenessSeconds")))


def store_department_sales(masked: DataFrame) -> DataFrame:
    """Daily purchases, units and revenue per store and department."""
    return (masked.groupBy(utc_day(F.col("purchaseDate")).alias("day"), "storeId", "department")
            .agg(F.count(F.lit(1)).alias("purchaseCount"),
                 F.sum(F.col("quantity").cast("long")).alias("units"),
                 F.sum(amount(masked)).alias("revenue")))


def zip_item_sales(patterns: DataFrame) -> DataFrame:
    """Purchases, amount and date range per zip code and item."""
    return (patterns.groupBy("zipCode", "item")
            .agg(F.count(F.lit(1)).alias("purchaseCount"),
                 F.sum("amount").alias("totalAmount"),
                 F.min("date").alias("firstDate"),
                 F.max("date").alias("lastDate")))


def audit_daily_counts(masked: DataFrame, employee: str = WATCHED_EMPLOYEE) -> DataFrame:
    """Audited sales and distinct items per UTC day and store."""
    audited = masked.where(F.col("employeeId") == F.lit(employee))
    return (audited.groupBy(utc_day(F.col("purchaseDate")).alias("day"), "storeId")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_distinct("itemPurchased").alias("items")))


def customer_lateness_profile(decoded: DataFrame, delay_seconds: int = 35 * 60) -> DataFrame:
    """Per customer id (null its own group): purchases, how many arrived more
    than the delay after they happened, and the worst lateness in seconds."""
    lateness = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("purchaseDate"))
    return decoded.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(lateness > F.lit(delay_seconds * 1_000_000)).alias("latePurchases"),
        F.floor(F.max(lateness) / F.lit(1_000_000)).cast("long").alias("maxLatenessSeconds"))
