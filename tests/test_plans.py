"""Physical plan checks: no Python in batch operators, no all-pairs joins,
filters and projections reach the parquet scan, hot keys are split."""

import os

import pytest

from marketstream.plans import retail, trades


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [retail.running_rewards, retail.correlated_purchases,
                                 retail.decode_purchases, trades.rolling_averages,
                                 trades.session_trade_totals, trades.enrich_trade_summaries])
def test_batch_plans_stay_in_the_jvm(spark, base, job):
    text = plan(job(spark, base))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in text


def test_correlation_is_an_equi_join(spark, base):
    text = plan(retail.correlated_purchases(spark, base))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "_bucket" in text


def test_one_json_parse_per_record(spark, base):
    assert plan(retail.decode_purchases(spark, base)).count("from_json") == 1


def test_scan_pruning_and_pushdown(spark, base):
    spark.catalog.clearCache()  # other tests may have cached the same table
    text = plan(trades.share_volumes(spark, base))
    assert "ReadSchema: struct<seq:bigint,symbol:string,industry:string,shares:int>" in text \
        or "ReadSchema: struct<seq:bigint,symbol:string,shares:int,industry:string>" in text
    quotes = plan(trades.latest_quotes(spark, base))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(price), EqualTo(topic,stock-ticker-table)]" \
        in quotes or "EqualTo(topic,stock-ticker-table)" in quotes


def test_running_totals_are_sliced(spark, base):
    text = plan(retail.running_rewards(spark, base))
    assert "_bucket" in text
