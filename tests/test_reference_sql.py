"""Every job with reference SQL returns the rows DuckDB computes from the same
tables (small scale and the table copy with nulls, repeats and odd keys)."""

import os

import pytest

from marketstream.plans import retail, streams, trades
from marketstream.plans.retail_sql import REFERENCE_SQL as RETAIL_SQL
from marketstream.plans.trades_sql import REFERENCE_SQL as TRADES_SQL
from tests.compare import diff, duck

JOBS = {
    "decode_purchases": retail.decode_purchases,
    "quarantine_bad_purchases": retail.quarantine_bad_purchases,
    "mask_cards": retail.mask_cards,
    "price_filter": retail.price_filter,
    "purchase_patterns": retail.purchase_patterns,
    "purchase_rewards": retail.purchase_rewards,
    "branch_departments": retail.branch_departments,
    "card_format_check": retail.card_format_check,
    "running_rewards": retail.running_rewards,
    "loyalty_rewards": streams.loyalty_rewards,
    "rewards_balance_table": streams.rewards_balance_table,
    "reward_leaderboard": retail.reward_leaderboard,
    "namesake_reward_keys": retail.namesake_reward_keys,
    "correlated_purchases": retail.correlated_purchases,
    "purchase_correlation": streams.purchase_correlation,
    "correlated_purchases_outer": retail.correlated_purchases_outer,
    "hourly_correlated_pairs": retail.hourly_correlated_pairs,
    "zip_item_sales": retail.zip_item_sales,
    "store_department_sales": retail.store_department_sales,
    "late_purchase_report": retail.late_purchase_report,
    "employee_audit_log": streams.employee_audit_log,
    "audit_daily_counts": retail.audit_daily_counts,
    "electronics_attach_rate": retail.electronics_attach_rate,
    "customer_lateness_profile": retail.customer_lateness_profile,
    "purchase_history_table": streams.purchase_history_table,
    "card_on_file_check": retail.card_on_file_check,
    "multi_store_alerts": retail.multi_store_alerts,
    "also_bought": retail.also_bought,
    "member_history_table": streams.member_history_table,
    "portfolio_profit": trades.portfolio_profit,
    "portfolio_risk": trades.portfolio_risk,
    "price_bars": trades.price_bars,
    "price_bars_stream": streams.price_bars_stream,
    "share_volumes": trades.share_volumes,
    "share_volume_totals": trades.share_volume_totals,
    "share_volume_totals_stream": streams.share_volume_totals_stream,
    "reduce_trades": trades.reduce_trades,
    "symbol_trade_summary": trades.symbol_trade_summary,
    "symbol_trade_summary_stream": streams.symbol_trade_summary_stream,
    "recent_summaries": trades.recent_summaries,
    "customer_trade_totals": trades.customer_trade_totals,
    "customer_totals_upsert": streams.customer_totals_upsert,
    "distinct_industries": trades.distinct_industries,
    "trade_summary_keys": trades.trade_summary_keys,
    "trade_summary_counts": trades.trade_summary_counts,
    "symbol_trade_counts": trades.symbol_trade_counts,
    "latest_quotes": streams.latest_quotes_table,
    "quote_trade_slippage": trades.quote_trade_slippage,
    "company_names_table": streams.company_names_table,
    "member_names_table": streams.member_names_table,
    "rolling_averages": trades.rolling_averages,
    "rolling_differentials": trades.rolling_differentials,
    "rolling_performance_stream": streams.rolling_performance_stream,
    "symbol_performance_latest": trades.symbol_performance_latest,
    "top_share_volumes": trades.top_share_volumes,
    "top_share_volumes_stream": streams.top_share_volumes_stream,
    "top_share_volumes_overall": trades.top_share_volumes_overall,
    "enrich_trade_summaries": trades.enrich_trade_summaries,
    "industry_news_join": trades.industry_news_join,
    "industry_leaders_with_news": trades.industry_leaders_with_news,
    "named_customer_portfolios": trades.named_customer_portfolios,
    "cogroup_clicks_trades": trades.cogroup_clicks_trades,
    "click_trade_activity": trades.click_trade_activity,
    "beer_sales_in_dollars": trades.beer_sales_in_dollars,
    "beer_sales_by_type": trades.beer_sales_by_type,
    "session_trade_totals": trades.session_trade_totals,
}
SQL = {**RETAIL_SQL, **TRADES_SQL}


def test_every_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duck(base)
    failures = {}
    for name, job in JOBS.items():
        only_spark, only_sql = diff(job(spark, base), con, SQL[name])
        if only_spark or only_sql:
            failures[name] = (list(only_spark)[:2], list(only_sql)[:2])
    assert not failures, failures


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    con = duck(base)
    zoned = ["decode_purchases", "store_department_sales", "hourly_correlated_pairs",
             "audit_daily_counts", "late_purchase_report", "session_trade_totals",
             "cogroup_clicks_trades", "symbol_trade_summary"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for name in zoned:
            only_spark, only_sql = diff(JOBS[name](spark, base), con, SQL[name])
            assert not only_spark and not only_sql, name
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
