"""Reference SQL (DuckDB dialect) for the purchase-feed jobs in ``retail.py``.

Each statement runs over a view ``purchase_feed`` holding the envelope table
and states the rows the matching job returns.  The payload is decoded here
with DuckDB's own JSON and date functions, so the statements check the Spark
decoder as well as the logic after it.  Timestamps are UTC.
"""

# Decoding: one row per distinct record, with the reason it is not a purchase.
DECODED_PURCHASES_CTE = r"""
env AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM purchase_feed
),
txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS s FROM env
),
js AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
  FROM txt
),
fields AS (
  SELECT *,
    j->>'$.quantity' AS q_t, try_cast(j->>'$.quantity' AS DOUBLE) AS q_d,
    j->>'$.price' AS p_t, try_cast(j->>'$.price' AS DOUBLE) AS p_d,
    j->>'$.purchaseDate' AS d_t,
    CAST(try_strptime(replace(j->>'$.purchaseDate', chr(8239), ' '),
         ['%b %d, %Y %I:%M:%S %p', '%b %d, %Y, %I:%M:%S %p']) AS TIMESTAMPTZ) AS d_v
  FROM js
),
checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN s IS NULL THEN 'not_utf8'
      WHEN j IS NULL THEN 'not_json'
      WHEN (q_t IS NOT NULL AND (q_d IS NULL OR isnan(q_d) OR q_d <> floor(q_d)
                                 OR q_d < -2147483648 OR q_d > 2147483647))
        OR (p_t IS NOT NULL AND p_d IS NULL)
        OR (d_t IS NOT NULL AND d_v IS NULL)
        OR list_has_any(json_type(j, ['$.firstName', '$.lastName', '$.customerId', '$.creditCardNumber', '$.itemPurchased',
                                      '$.department', '$.employeeId', '$.zipCode', '$.storeId']), ['OBJECT', 'ARRAY'])
        THEN 'bad_field'
      WHEN j->>'$.creditCardNumber' IS NULL THEN 'no_card'
    END AS status
  FROM fields
),
decoded AS (
  SELECT "partition", "offset", "timestamp",
    j->>'$.firstName' AS firstName, j->>'$.lastName' AS lastName,
    j->>'$.customerId' AS customerId, j->>'$.creditCardNumber' AS creditCardNumber,
    j->>'$.itemPurchased' AS itemPurchased, j->>'$.department' AS department,
    j->>'$.employeeId' AS employeeId,
    TRY_CAST(coalesce(q_d, 0) AS INTEGER) AS quantity, coalesce(p_d, 0.0) AS price,
    d_v AS purchaseDate, j->>'$.zipCode' AS zipCode, j->>'$.storeId' AS storeId
  FROM checked WHERE status IS NULL OR status = 'no_card'
),
masked AS (
  SELECT * REPLACE (
    CASE WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) < 4 THEN 'xxxx'
         ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4]
    END AS creditCardNumber)
  FROM decoded WHERE creditCardNumber IS NOT NULL
),
rewarded AS (
  SELECT *, coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS nameKey,
    price * quantity AS purchaseTotal,
    CASE WHEN isnan(price * quantity) THEN 0
         WHEN price * quantity >= 2147483647 THEN 2147483647
         WHEN price * quantity <= -2147483648 THEN -2147483648
         ELSE CAST(trunc(price * quantity) AS INTEGER) END AS points
  FROM masked
),
branched AS (
  SELECT *, CASE WHEN lower(department) = 'coffee' THEN 'coffee'
                 WHEN lower(department) = 'electronics' THEN 'electronics' END AS branch
  FROM masked
),
pairs AS (
  SELECT c."partition" AS coffee_partition, c."offset" AS coffee_offset,
    e."partition" AS electronics_partition, e."offset" AS electronics_offset,
    c.customerId,
    list_filter([c.itemPurchased, e.itemPurchased], lambda x: x IS NOT NULL) AS itemsPurchased,
    c.price + e.price AS totalAmount,
    c.purchaseDate AS firstPurchaseTime, e.purchaseDate AS secondPurchaseTime
  FROM branched c JOIN branched e
    ON c.branch = 'coffee' AND e.branch = 'electronics' AND c.customerId = e.customerId
   AND e.purchaseDate BETWEEN c.purchaseDate - INTERVAL 20 MINUTE
                          AND c.purchaseDate + INTERVAL 20 MINUTE
)
"""


def _with(body: str) -> str:
    return "WITH " + DECODED_PURCHASES_CTE + body


DECODE_PURCHASES_SQL = _with("SELECT * FROM decoded")

QUARANTINE_SQL = _with("""
SELECT "partition", "offset", "timestamp", status AS reason FROM checked WHERE status IS NOT NULL
""")

MASK_CARDS_SQL = _with('SELECT "partition", "offset", creditCardNumber FROM masked')

PRICE_FILTER_SQL = _with("""
SELECT "partition", "offset", epoch_ms(purchaseDate) AS key, * EXCLUDE ("partition", "offset", "timestamp")
FROM masked WHERE price > 5.0 AND NOT isnan(price)
""")

PURCHASE_PATTERNS_SQL = _with("""
SELECT "partition", "offset", zipCode, itemPurchased AS item, purchaseDate AS date,
       price * quantity AS amount FROM masked
""")

PURCHASE_REWARDS_SQL = _with("""
SELECT "partition", "offset", nameKey AS customerId, purchaseTotal,
       CAST(points AS BIGINT) AS totalRewardPoints, points AS currentRewardPoints,
       0 AS daysFromLastPurchase FROM rewarded
""")

BRANCH_DEPARTMENTS_SQL = _with("""
SELECT "partition", "offset", branch, customerId FROM branched WHERE branch IS NOT NULL
""")

CARD_FORMAT_SQL = _with(r"""
SELECT "partition", "offset", customerId,
       coalesce(regexp_full_match(creditCardNumber, '[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}'), false) AS valid
FROM decoded
""")

RUNNING_REWARDS_SQL = _with("""
SELECT "partition", "offset", nameKey AS customerId, purchaseTotal,
       CAST(sum(points) OVER (PARTITION BY nameKey ORDER BY "timestamp", "partition", "offset"
                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS totalRewardPoints,
       points AS currentRewardPoints, 0 AS daysFromLastPurchase
FROM rewarded
""")

REWARD_BALANCES_SQL = _with("""
SELECT nameKey AS customerId, CAST(sum(points) AS BIGINT) AS totalRewardPoints,
       count(*) AS purchaseCount, max(purchaseDate) AS lastPurchaseDate
FROM rewarded GROUP BY nameKey
""")

REWARD_LEADERBOARD_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY total DESC, nameKey) AS INTEGER) AS rank,
       nameKey AS customerId, total AS totalRewardPoints
FROM (SELECT nameKey, CAST(sum(points) AS BIGINT) AS total FROM rewarded GROUP BY nameKey)
ORDER BY total DESC, nameKey LIMIT 10
""")

NAMESAKE_KEYS_SQL = _with("""
SELECT nameKey AS customerId, list_sort(list_distinct(list(customerId))) AS customerIds,
       count(*) AS purchaseCount
FROM rewarded GROUP BY nameKey HAVING count(DISTINCT customerId) >= 2
""")

CORRELATED_PURCHASES_SQL = _with("SELECT * FROM pairs")

CORRELATED_PURCHASES_OUTER_SQL = _with("""
SELECT * FROM pairs
UNION ALL
SELECT b."partition", b."offset", NULL, NULL, b.customerId,
       list_filter([b.itemPurchased], lambda x: x IS NOT NULL), b.price, b.purchaseDate, NULL
FROM branched b WHERE b.branch = 'coffee'
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.coffee_partition = b."partition"
                                          AND p.coffee_offset = b."offset")
UNION ALL
SELECT NULL, NULL, b."partition", b."offset", b.customerId,
       list_filter([b.itemPurchased], lambda x: x IS NOT NULL), b.price, NULL, b.purchaseDate
FROM branched b WHERE b.branch = 'electronics'
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.electronics_partition = b."partition"
                                          AND p.electronics_offset = b."offset")
""")

HOURLY_PAIRS_SQL = _with("""
SELECT date_trunc('hour', firstPurchaseTime) AS hour, count(*) AS pairs,
       count(DISTINCT customerId) AS customers, sum(totalAmount) AS totalAmount
FROM pairs GROUP BY 1
""")

ZIP_ITEM_SALES_SQL = _with("""
SELECT zipCode, itemPurchased AS item, count(*) AS purchaseCount,
       sum(price * quantity) AS totalAmount, min(purchaseDate) AS firstDate,
       max(purchaseDate) AS lastDate
FROM masked GROUP BY zipCode, itemPurchased
""")

STORE_DEPARTMENT_SALES_SQL = _with("""
SELECT CAST(purchaseDate AS DATE) AS day, storeId, department, count(*) AS purchaseCount,
       CAST(sum(quantity) AS BIGINT) AS units, sum(price * quantity) AS revenue
FROM masked GROUP BY 1, 2, 3
""")

LATE_PURCHASES_SQL = _with("""
SELECT "partition", "offset", customerId, purchaseDate, "timestamp",
       CAST(floor((epoch_us("timestamp") - epoch_us(purchaseDate)) / 1000000) AS BIGINT)
         AS latenessSeconds
FROM decoded WHERE epoch_us("timestamp") - epoch_us(purchaseDate) > 35 * 60 * 1000000
""")

EMPLOYEE_AUDIT_SQL = _with("""
SELECT "partition", "offset", purchaseDate, employeeId, itemPurchased
FROM masked WHERE employeeId = '000000'
""")

AUDIT_DAILY_COUNTS_SQL = _with("""
SELECT CAST(purchaseDate AS DATE) AS day, storeId, count(*) AS sales,
       count(DISTINCT itemPurchased) AS items
FROM masked WHERE employeeId = '000000' GROUP BY 1, 2
""")

COLOCATION_GROUPS_SQL = _with("""
SELECT "partition", "offset", customerId FROM masked
""")

ELECTRONICS_ATTACH_RATE_SQL = _with("""
SELECT CAST(b.purchaseDate AS DATE) AS day, b.storeId, count(*) AS electronicsPurchases,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs p
                                      WHERE p.electronics_partition = b."partition"
                                        AND p.electronics_offset = b."offset")) AS withCoffee,
       withCoffee / count(*) AS attachRate
FROM branched b WHERE b.branch = 'electronics' GROUP BY 1, 2
""")

CUSTOMER_LATENESS_SQL = _with("""
SELECT customerId, count(*) AS purchases,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(purchaseDate) > 35 * 60 * 1000000)
         AS latePurchases,
       CAST(floor(max(epoch_us("timestamp") - epoch_us(purchaseDate)) / 1000000) AS BIGINT)
         AS maxLatenessSeconds
FROM decoded GROUP BY customerId
""")

PURCHASE_HISTORY_SQL = _with("""
SELECT CAST(purchaseDate AS DATE) AS day, first['p'] AS "partition", first['o'] AS "offset", * EXCLUDE (first)
FROM (SELECT * EXCLUDE ("partition", "offset", "timestamp"), min({'t': "timestamp", 'p': "partition", 'o': "offset"}) AS first,
             count(*) AS copies
      FROM masked GROUP BY ALL)
""")

CARD_ON_FILE_SQL = _with(r"""
, paid AS (
  SELECT *, nullif(regexp_replace(creditCardNumber, '[^0-9]', '', 'g'), '') AS card FROM decoded WHERE creditCardNumber IS NOT NULL
),
versions AS (
  SELECT customerId, updatedAt, nullif(regexp_replace(creditCardNumber, '[^0-9]', '', 'g'), '') AS card FROM members
),
dated AS (
  SELECT p.*, (SELECT max(updatedAt) FROM versions v WHERE v.customerId = p.customerId AND v.updatedAt <= p.purchaseDate) AS since
  FROM paid p
)
SELECT "partition", "offset", customerId, storeId, purchaseDate,
  CASE WHEN NOT EXISTS (SELECT 1 FROM versions v WHERE v.customerId = d.customerId) THEN 'unknown_member'
       WHEN EXISTS (SELECT 1 FROM versions v WHERE v.customerId = d.customerId AND v.card = d.card AND v.updatedAt < d.since) THEN 'old_card'
       WHEN EXISTS (SELECT 1 FROM versions v WHERE v.customerId = d.customerId AND v.card = d.card AND v.updatedAt > d.purchaseDate)
         THEN 'new_card'
       ELSE 'other_card' END AS reason
FROM dated d
WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.customerId = d.customerId AND v.card = d.card AND v.updatedAt = d.since)
""")

MULTI_STORE_ALERTS_SQL = _with("""
SELECT a."partition", a."offset", a.customerId, a.storeId, a.purchaseDate, count(DISTINCT b.storeId) AS otherStores,
       max({'t': b.purchaseDate, 's': b.storeId})['s'] AS lastOtherStore
FROM masked a JOIN masked b ON a.customerId = b.customerId AND a.storeId <> b.storeId
 AND b.purchaseDate BETWEEN a.purchaseDate - INTERVAL 10 MINUTE AND a.purchaseDate
GROUP BY ALL
""")

ALSO_BOUGHT_SQL = _with("""
, bought AS (SELECT DISTINCT customerId AS c, itemPurchased AS i FROM masked WHERE customerId IS NOT NULL AND itemPurchased IS NOT NULL),
sizes AS (SELECT i, count(*) AS n FROM bought GROUP BY i),
shared AS (SELECT a.i AS a, b.i AS b, count(*) AS n FROM bought a JOIN bought b ON a.c = b.c AND a.i <> b.i GROUP BY ALL)
SELECT a AS item, CAST(row_number() OVER (PARTITION BY a ORDER BY s.n / (x.n + y.n - s.n) DESC, b) AS INTEGER) AS rank,
       b AS otherItem, s.n AS customers, s.n / (x.n + y.n - s.n) AS similarity
FROM shared s JOIN sizes x ON x.i = a JOIN sizes y ON y.i = b QUALIFY rank <= 10
""")

REFERENCE_SQL = {
    "purchase_history_table": PURCHASE_HISTORY_SQL,
    "card_on_file_check": CARD_ON_FILE_SQL,
    "multi_store_alerts": MULTI_STORE_ALERTS_SQL,
    "also_bought": ALSO_BOUGHT_SQL,
    "electronics_attach_rate": ELECTRONICS_ATTACH_RATE_SQL,
    "customer_lateness_profile": CUSTOMER_LATENESS_SQL,
    "decode_purchases": DECODE_PURCHASES_SQL,
    "quarantine_bad_purchases": QUARANTINE_SQL,
    "mask_cards": MASK_CARDS_SQL,
    "price_filter": PRICE_FILTER_SQL,
    "purchase_patterns": PURCHASE_PATTERNS_SQL,
    "purchase_rewards": PURCHASE_REWARDS_SQL,
    "branch_departments": BRANCH_DEPARTMENTS_SQL,
    "card_format_check": CARD_FORMAT_SQL,
    "running_rewards": RUNNING_REWARDS_SQL,
    "loyalty_rewards": RUNNING_REWARDS_SQL,
    "rewards_balance_table": REWARD_BALANCES_SQL,
    "reward_leaderboard": REWARD_LEADERBOARD_SQL,
    "namesake_reward_keys": NAMESAKE_KEYS_SQL,
    "correlated_purchases": CORRELATED_PURCHASES_SQL,
    "purchase_correlation": CORRELATED_PURCHASES_SQL,
    "correlated_purchases_outer": CORRELATED_PURCHASES_OUTER_SQL,
    "hourly_correlated_pairs": HOURLY_PAIRS_SQL,
    "zip_item_sales": ZIP_ITEM_SALES_SQL,
    "store_department_sales": STORE_DEPARTMENT_SALES_SQL,
    "late_purchase_report": LATE_PURCHASES_SQL,
    "employee_audit_log": EMPLOYEE_AUDIT_SQL,
    "audit_daily_counts": AUDIT_DAILY_COUNTS_SQL,
}
