"""Explicit schemas of the wire records and of the job outputs (never inferred)."""

from pyspark.sql import types as T

# The twelve purchase fields in wire order, with their decoded Spark types.
PURCHASE_FIELDS = [
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
    ("customerId", T.StringType()),
    ("creditCardNumber", T.StringType()),
    ("itemPurchased", T.StringType()),
    ("department", T.StringType()),
    ("employeeId", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", T.DoubleType()),
    ("purchaseDate", T.TimestampType()),
    ("zipCode", T.StringType()),
    ("storeId", T.StringType()),
]
PURCHASE_COLUMNS = [name for name, _ in PURCHASE_FIELDS]

# Wire schema: every field is read as text so that quoted numbers, bare numbers
# and malformed values can be told apart and converted explicitly afterwards.
PURCHASE_WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PURCHASE_COLUMNS])

# Envelope of a topic record, as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

TRADE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("shares", T.IntegerType()),
    T.StructField("sharePrice", T.DoubleType()),
    T.StructField("customerId", T.StringType()),
    T.StructField("transactionTimestamp", T.TimestampType()),
    T.StructField("purchase", T.BooleanType()),
])

QUOTE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quoteTime", T.TimestampType()),
])

CLICK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

BEER_SALE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("totalSale", T.DoubleType()),
    T.StructField("numberCases", T.IntegerType()),
    T.StructField("beerType", T.StringType()),
])

MEMBER_SCHEMA = T.StructType([
    T.StructField("customerId", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("creditCardNumber", T.StringType()),
    T.StructField("updatedAt", T.TimestampType()),
])

COMPANY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("volatility", T.DoubleType()),
    T.StructField("lastSold", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
])

NEWS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("industry", T.StringType()),
    T.StructField("news", T.StringType()),
    T.StructField("publishedAt", T.TimestampType()),
])

# Table name -> schema, for the readers in marketstream.sources.
TABLE_SCHEMAS = {
    "purchase_feed": ENVELOPE_SCHEMA,
    "stock_trades": TRADE_SCHEMA,
    "quote_feed": QUOTE_SCHEMA,
    "click_feed": CLICK_SCHEMA,
    "beer_sales": BEER_SALE_SCHEMA,
    "members": MEMBER_SCHEMA,
    "listed_companies": COMPANY_SCHEMA,
    "news_feed": NEWS_SCHEMA,
}

REWARD_COLUMNS = ["customerId", "purchaseTotal", "totalRewardPoints",
                  "currentRewardPoints", "daysFromLastPurchase"]
