"""Reference SQL (DuckDB dialect) for the trade jobs in ``trades.py``.

Statements run over views named after the input tables (stock_trades,
quote_feed, click_feed, beer_sales, members, listed_companies, news_feed)
and state the rows the matching job returns, with the report defaults:
buy sector 'Energy', top 5, a 30-minute session gap.
"""

SHARE_VOLUMES_SQL = "SELECT seq, symbol, shares, industry FROM stock_trades"

SHARE_VOLUME_TOTALS_SQL = """
SELECT symbol, CAST(sum(coalesce(shares, 0)) AS BIGINT) AS shares,
       arg_min_null(industry, seq) AS industry
FROM stock_trades GROUP BY symbol
"""

REDUCE_TRADES_SQL = """
SELECT customerId, symbol, min(seq) AS seq, arg_min_null(sector, seq) AS sector,
       arg_min_null(industry, seq) AS industry, CAST(sum(coalesce(shares, 0)) AS BIGINT) AS shares,
       arg_min_null(sharePrice, seq) AS sharePrice,
       arg_min_null(transactionTimestamp, seq) AS transactionTimestamp,
       arg_min_null(purchase, seq) AS purchase
FROM stock_trades GROUP BY customerId, symbol
"""

SYMBOL_TRADE_SUMMARY_SQL = """
SELECT symbol AS tickerSymbol, coalesce(sum(sharePrice), 0.0) AS amount,
       CAST(sum(CASE WHEN lower(sector) = 'energy' THEN coalesce(shares, 0) ELSE 0 END) AS BIGINT)
         AS sharesPurchased,
       CAST(sum(CASE WHEN lower(sector) = 'energy' THEN 0 ELSE coalesce(shares, 0) END) AS BIGINT)
         AS sharesSold,
       epoch_ms(max(transactionTimestamp)) AS lastUpdatedTime
FROM stock_trades GROUP BY symbol
"""

RECENT_SUMMARIES_SQL = ("SELECT * FROM (" + SYMBOL_TRADE_SUMMARY_SQL + ") "
                        "WHERE 1773014400000 - lastUpdatedTime <= 600000")

CUSTOMER_TRADE_TOTALS_SQL = """
SELECT customerId, totalShares, totalPrice,
       CASE WHEN totalShares = 0 OR NOT isfinite(totalPrice / totalShares) THEN NULL
            ELSE totalPrice / totalShares END AS averagePrice
FROM (SELECT customerId, CAST(sum(coalesce(shares, 0)) AS BIGINT) AS totalShares,
             sum(CASE WHEN sharePrice IS NULL OR shares IS NULL THEN 0.0
                      ELSE sharePrice * shares END) AS totalPrice
      FROM stock_trades GROUP BY customerId)
"""

DISTINCT_INDUSTRIES_SQL = "SELECT DISTINCT industry FROM listed_companies"

TRADE_SUMMARY_KEYS_SQL = ("SELECT seq, customerId, symbol AS stockTicker, industry "
                          "FROM stock_trades")

TRADE_SUMMARY_COUNTS_SQL = """
SELECT customerId, symbol AS stockTicker, industry, count(*) AS summaryCount
FROM stock_trades GROUP BY customerId, symbol, industry
"""

SYMBOL_TRADE_COUNTS_SQL = "SELECT symbol, count(*) AS count FROM stock_trades GROUP BY symbol"

LATEST_QUOTES_SQL = """
SELECT symbol, arg_max(price, seq) AS price, arg_max(quoteTime, seq) AS quoteTime, max(seq) AS seq
FROM quote_feed WHERE topic = 'stock-ticker-table' AND price IS NOT NULL GROUP BY symbol
"""

COMPANY_NAMES_SQL = "SELECT upper(symbol) AS symbol, name AS companyName FROM listed_companies"

MEMBER_NAMES_SQL = """
SELECT customerId, arg_max(customerName, (updatedAt, customerName)) AS customerName
FROM (SELECT customerId, updatedAt,
             coalesce(lastName, 'null') || ', ' || coalesce(firstName, 'null') AS customerName
      FROM members)
GROUP BY customerId
"""

_ROLLING_CTE = """
WITH v AS (
  SELECT seq, symbol, coalesce(sharePrice, 0.0) AS p, coalesce(shares, 0) AS s,
    count(*) OVER w20 AS n_now, avg(coalesce(sharePrice, 0.0)) OVER w20 AS a_p,
    avg(coalesce(shares, 0)) OVER w20 AS a_s,
    count(*) OVER wprev AS n_prev, avg(coalesce(sharePrice, 0.0)) OVER wprev AS b_p,
    avg(coalesce(shares, 0)) OVER wprev AS b_s
  FROM stock_trades
  WINDOW w20 AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         wprev AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), r AS (
  SELECT seq, symbol, p AS currentPrice, CAST(s AS INTEGER) AS currentShareVolume,
    CASE WHEN n_now >= 20 THEN a_p END AS currentAveragePrice,
    CASE WHEN n_now >= 20 THEN a_s END AS currentAverageVolume,
    CASE WHEN n_prev < 20 THEN 0.0 WHEN b_p = 0 THEN NULL ELSE (p / b_p - 1) * 100 END
      AS priceDifferential,
    CASE WHEN n_prev < 20 THEN 0.0 WHEN b_s = 0 THEN NULL ELSE (s / b_s - 1) * 100 END
      AS shareDifferential
  FROM v
)
"""

ROLLING_AVERAGES_SQL = _ROLLING_CTE + """
SELECT seq, symbol, currentPrice, currentShareVolume, currentAveragePrice, currentAverageVolume
FROM r
"""

ROLLING_DIFFERENTIALS_SQL = _ROLLING_CTE + """
SELECT seq, symbol, priceDifferential, shareDifferential FROM r
"""

ROLLING_PERFORMANCE_SQL = _ROLLING_CTE + "SELECT * FROM r"

SYMBOL_PERFORMANCE_LATEST_SQL = _ROLLING_CTE + """
, q AS (
  SELECT symbol, arg_max(price, seq) AS price FROM quote_feed
  WHERE topic = 'stock-ticker-table' AND price IS NOT NULL GROUP BY symbol
)
SELECT r.symbol, r.seq, r.currentPrice, r.currentAveragePrice, r.priceDifferential,
       r.shareDifferential, q.price AS quotePrice
FROM r LEFT JOIN q ON r.symbol = q.symbol
WHERE r.seq = (SELECT max(seq) FROM stock_trades t WHERE t.symbol = r.symbol)
"""

_TOTALS_CTE = """
WITH totals AS (
  SELECT symbol, CAST(sum(coalesce(shares, 0)) AS BIGINT) AS shares,
         arg_min_null(industry, seq) AS industry, min(seq) AS firstSeq
  FROM stock_trades GROUP BY symbol
)
"""

TOP_SHARE_VOLUMES_SQL = _TOTALS_CTE + """
, collapsed AS (
  SELECT industry, shares, arg_min(symbol, firstSeq) AS symbol
  FROM totals GROUP BY industry, shares
)
SELECT industry, CAST(rank AS INTEGER) AS rank, symbol, shares FROM (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY shares DESC) AS rank
  FROM collapsed) WHERE rank <= 5
"""

TOP_SHARE_VOLUMES_OVERALL_SQL = _TOTALS_CTE + """
, collapsed AS (
  SELECT shares, arg_min(symbol, firstSeq) AS symbol, arg_min_null(industry, firstSeq) AS industry
  FROM totals GROUP BY shares
)
SELECT CAST(row_number() OVER (ORDER BY shares DESC) AS INTEGER) AS rank, symbol, shares, industry
FROM collapsed ORDER BY shares DESC LIMIT 5
"""

_NEWS_CTE = """
news AS (
  SELECT industry, arg_max_null(news, seq) AS news FROM news_feed
  WHERE industry IS NOT NULL GROUP BY industry
)
"""

ENRICH_TRADE_SUMMARIES_SQL = """
WITH names AS (""" + MEMBER_NAMES_SQL + """),
counts AS (""" + TRADE_SUMMARY_COUNTS_SQL + """)
SELECT c.customerId, c.stockTicker, c.industry, c.summaryCount, n.customerName,
       l.name AS companyName
FROM counts c LEFT JOIN names n ON c.customerId = n.customerId
LEFT JOIN listed_companies l ON upper(l.symbol) = c.stockTicker
"""

INDUSTRY_NEWS_JOIN_SQL = "WITH " + _NEWS_CTE + """,
counts AS (""" + TRADE_SUMMARY_COUNTS_SQL + """)
SELECT c.*, n.news FROM counts c LEFT JOIN news n ON c.industry = n.industry
"""

INDUSTRY_LEADERS_WITH_NEWS_SQL = """
WITH leaders AS (""" + TOP_SHARE_VOLUMES_SQL + "), " + _NEWS_CTE + """
SELECT l.*, n.news FROM leaders l LEFT JOIN news n ON l.industry = n.industry
"""

NAMED_PORTFOLIOS_SQL = """
WITH names AS (""" + MEMBER_NAMES_SQL + """),
totals AS (""" + CUSTOMER_TRADE_TOTALS_SQL + """)
SELECT t.customerId, n.customerName, t.totalShares, t.totalPrice, t.averagePrice
FROM totals t LEFT JOIN names n ON t.customerId = n.customerId
"""

_ACTIVITY_CTE = """
WITH tagged AS (
  SELECT symbol, date_trunc('hour', "timestamp") AS hour, seq AS clickSeq,
         CAST(NULL AS BIGINT) AS tradeSeq, CAST(NULL AS INTEGER) AS shares FROM click_feed
  UNION ALL
  SELECT symbol, date_trunc('hour', transactionTimestamp), NULL, seq, shares FROM stock_trades
)
"""

COGROUP_CLICKS_TRADES_SQL = _ACTIVITY_CTE + """
SELECT symbol, hour,
       coalesce(list_sort(list(clickSeq) FILTER (WHERE clickSeq IS NOT NULL)), []) AS clickSeqs,
       coalesce(list_sort(list(tradeSeq) FILTER (WHERE tradeSeq IS NOT NULL)), []) AS tradeSeqs
FROM tagged GROUP BY symbol, hour
"""

CLICK_TRADE_ACTIVITY_SQL = _ACTIVITY_CTE + """
SELECT symbol, hour, count(clickSeq) AS clicks, count(tradeSeq) AS trades,
       CAST(coalesce(sum(shares), 0) AS BIGINT) AS shares
FROM tagged GROUP BY symbol, hour
"""

_DOLLARS = """totalSale / CASE currency WHEN 'EURO' THEN 1.09 WHEN 'POUNDS' THEN 1.2929
                      WHEN 'DOLLARS' THEN 1.0 END"""

BEER_SALES_IN_DOLLARS_SQL = f"SELECT seq, currency, totalSale, {_DOLLARS} AS dollars FROM beer_sales"

BEER_SALES_BY_TYPE_SQL = f"""
SELECT beerType, count(*) AS sales, CAST(sum(numberCases) AS BIGINT) AS cases,
       coalesce(sum(d), 0.0) AS dollars, count(*) FILTER (WHERE d IS NULL) AS unconverted
FROM (SELECT beerType, numberCases, {_DOLLARS} AS d FROM beer_sales) GROUP BY beerType
"""

SESSION_TRADE_TOTALS_SQL = """
WITH o AS (
  SELECT *, lag(transactionTimestamp) OVER (PARTITION BY customerId
                                             ORDER BY transactionTimestamp, seq) AS prev
  FROM stock_trades WHERE customerId IS NOT NULL
), f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR transactionTimestamp - prev >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY customerId ORDER BY transactionTimestamp, seq
                  ROWS UNBOUNDED PRECEDING) AS session
  FROM o
)
SELECT customerId, min(transactionTimestamp) AS sessionStart,
       max(transactionTimestamp) + INTERVAL 30 MINUTE AS sessionEnd,
       customerId || '@' || strftime(min(transactionTimestamp), '%Y-%m-%dT%H:%M:%S') AS sessionInfo,
       CAST(sum(coalesce(shares, 0)) AS BIGINT) AS totalShares,
       sum(CASE WHEN sharePrice IS NULL OR shares IS NULL THEN 0.0 ELSE sharePrice * shares END)
         AS totalPrice
FROM f GROUP BY customerId, session
"""

QUOTE_TRADE_SLIPPAGE_SQL = """
WITH quotes AS (
  SELECT symbol, quoteTime, max(seq) AS quoteSeq, arg_max(price, seq) AS quotePrice
  FROM quote_feed
  WHERE topic = 'stock-ticker-table' AND price IS NOT NULL AND symbol IS NOT NULL AND quoteTime IS NOT NULL
  GROUP BY symbol, quoteTime)
SELECT t.seq, t.symbol, t.transactionTimestamp, t.sharePrice,
       q.quoteSeq, q.quoteTime, q.quotePrice, t.sharePrice - q.quotePrice AS gap
FROM stock_trades t
ASOF LEFT JOIN quotes q ON t.symbol = q.symbol AND t.transactionTimestamp >= q.quoteTime
"""

PRICE_BARS_SQL = """
SELECT symbol, time_bucket(INTERVAL 1 HOUR, transactionTimestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS barStart,
       min({'t': transactionTimestamp, 's': seq, 'p': sharePrice})['p'] AS open, max(sharePrice) AS high, min(sharePrice) AS low,
       max({'t': transactionTimestamp, 's': seq, 'p': sharePrice})['p'] AS close, count(*) AS trades,
       CAST(sum(coalesce(shares, 0)) AS BIGINT) AS volume,
       sum(sharePrice * coalesce(shares, 0)) / nullif(sum(coalesce(shares, 0)), 0) AS averagePrice
FROM stock_trades WHERE isfinite(sharePrice) GROUP BY ALL
"""

PORTFOLIO_PROFIT_SQL = """
WITH quotes AS (
  SELECT symbol, arg_max(price, seq) AS price FROM quote_feed WHERE topic = 'stock-ticker-table' AND price IS NOT NULL GROUP BY symbol
)
SELECT customerId, t.symbol, CAST(sum(CASE WHEN purchase THEN 1 ELSE -1 END * coalesce(shares, 0)) AS BIGINT) AS position,
       sum(CASE WHEN purchase THEN 1 ELSE -1 END * coalesce(sharePrice * shares, 0)) AS netCost, any_value(q.price) AS quotePrice,
       position * quotePrice AS marketValue, marketValue - netCost AS profit
FROM stock_trades t LEFT JOIN quotes q ON q.symbol = t.symbol GROUP BY customerId, t.symbol
"""

MEMBER_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT customerId, firstName, lastName, updatedAt AS validFrom,
    CASE WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) < 4 THEN 'xxxx'
         ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4] END AS creditCardNumber
  FROM members
)
SELECT v.*, (SELECT min(validFrom) FROM versions n WHERE n.customerId = v.customerId AND n.validFrom > v.validFrom) AS validTo
FROM versions v
"""

PORTFOLIO_RISK_SQL = """
WITH trades AS (
  SELECT *, (1773014400000000 - epoch_us(transactionTimestamp)) / 3600000000.0 AS age FROM stock_trades
  WHERE epoch_us(transactionTimestamp) <= 1773014400000000
), prices AS (
  SELECT symbol, m AS moment, arg_max(sharePrice, (transactionTimestamp, seq)) AS price
  FROM trades, range(169) moments(m) WHERE age >= 168 - m AND isfinite(sharePrice) AND sharePrice > 0 GROUP BY symbol, m
), changes AS (
  SELECT now.symbol, now.moment, coalesce(now.price / before.price - 1, 0) AS change
  FROM prices now LEFT JOIN prices before ON before.symbol = now.symbol AND before.moment = now.moment - 1
), positions AS (
  SELECT customerId, t.symbol, sum(CASE WHEN purchase THEN 1 ELSE -1 END * coalesce(shares, 0)) * any_value(p.price) AS value
  FROM trades t JOIN prices p ON p.symbol = t.symbol AND p.moment = 168 GROUP BY customerId, t.symbol
), losses AS (
  SELECT customerId, hour, -sum(value * coalesce(change, 0)) AS loss
  FROM (SELECT * FROM positions, range(1, 169) hours(hour)) p LEFT JOIN changes c ON c.symbol = p.symbol AND c.moment = p.hour
  GROUP BY customerId, hour
), risks AS (SELECT customerId, list_sort(list(loss))[160] AS valueAtRisk FROM losses GROUP BY customerId)
SELECT v.customerId, v.marketValue, valueAtRisk
FROM (SELECT customerId, sum(value) AS marketValue FROM positions GROUP BY customerId) v
JOIN risks r ON r.customerId IS NOT DISTINCT FROM v.customerId
"""

REFERENCE_SQL = {
    "portfolio_risk": PORTFOLIO_RISK_SQL,
    "portfolio_profit": PORTFOLIO_PROFIT_SQL,
    "member_history_table": MEMBER_HISTORY_SQL,
    "price_bars": PRICE_BARS_SQL,
    "price_bars_stream": PRICE_BARS_SQL,
    "share_volumes": SHARE_VOLUMES_SQL,
    "share_volume_totals": SHARE_VOLUME_TOTALS_SQL,
    "share_volume_totals_stream": SHARE_VOLUME_TOTALS_SQL,
    "reduce_trades": REDUCE_TRADES_SQL,
    "symbol_trade_summary": SYMBOL_TRADE_SUMMARY_SQL,
    "symbol_trade_summary_stream": SYMBOL_TRADE_SUMMARY_SQL,
    "recent_summaries": RECENT_SUMMARIES_SQL,
    "customer_trade_totals": CUSTOMER_TRADE_TOTALS_SQL,
    "customer_totals_upsert": CUSTOMER_TRADE_TOTALS_SQL,
    "distinct_industries": DISTINCT_INDUSTRIES_SQL,
    "trade_summary_keys": TRADE_SUMMARY_KEYS_SQL,
    "trade_summary_counts": TRADE_SUMMARY_COUNTS_SQL,
    "symbol_trade_counts": SYMBOL_TRADE_COUNTS_SQL,
    "latest_quotes": LATEST_QUOTES_SQL,
    "quote_trade_slippage": QUOTE_TRADE_SLIPPAGE_SQL,
    "company_names_table": COMPANY_NAMES_SQL,
    "member_names_table": MEMBER_NAMES_SQL,
    "rolling_averages": ROLLING_AVERAGES_SQL,
    "rolling_differentials": ROLLING_DIFFERENTIALS_SQL,
    "rolling_performance_stream": ROLLING_PERFORMANCE_SQL,
    "symbol_performance_latest": SYMBOL_PERFORMANCE_LATEST_SQL,
    "top_share_volumes": TOP_SHARE_VOLUMES_SQL,
    "top_share_volumes_stream": TOP_SHARE_VOLUMES_SQL,
    "top_share_volumes_overall": TOP_SHARE_VOLUMES_OVERALL_SQL,
    "enrich_trade_summaries": ENRICH_TRADE_SUMMARIES_SQL,
    "industry_news_join": INDUSTRY_NEWS_JOIN_SQL,
    "industry_leaders_with_news": INDUSTRY_LEADERS_WITH_NEWS_SQL,
    "named_customer_portfolios": NAMED_PORTFOLIOS_SQL,
    "cogroup_clicks_trades": COGROUP_CLICKS_TRADES_SQL,
    "click_trade_activity": CLICK_TRADE_ACTIVITY_SQL,
    "beer_sales_in_dollars": BEER_SALES_IN_DOLLARS_SQL,
    "beer_sales_by_type": BEER_SALES_BY_TYPE_SQL,
    "session_trade_totals": SESSION_TRADE_TOTALS_SQL,
}
