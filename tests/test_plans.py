import pytest

from scorewatch.plans import drift, features, predictions, registry


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_two_columns_and_shuffles_once_for_the_aggregate(spark, small):
    plan = _plan(features.fraud_rate_by_merchant(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "[merchant_category" in scan and "is_fraud" in scan and "amount" not in scan
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_runs_are_limited_before_the_shuffle(spark, small):
    plan = _plan(registry.latest_run_per_type(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_look_back_reaches_the_scan(spark, small):
    plan = _plan(predictions.recent_predictions(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ts#" in scan and "DataFilters" in scan and ">=" in scan
