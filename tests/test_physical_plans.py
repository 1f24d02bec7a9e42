"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re

import pytest

from tests.building import make_df, make_feed_message
from tillcast.operators.bloom import split_by_keys
from tillcast.operators.feed import merge_feed
from tillcast.plans import (
    dashboard,
    forecasts,
    inputs,
    issued,
    saved_models,
    series,
    training,
)
from tillcast.plans.steps import features
from tillcast.session import get_task_count


@pytest.fixture
def executed_plan(configure, capsys):
    """Disable auto-broadcast and provide a function that runs a query and returns its final plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\+- Exchange ", plan))


def find_order_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*order_lines.*", plan)


def test_features_use_one_pruned_scan_and_two_shuffles_of_aggregates(
    spark, data_dir, executed_plan
):
    plan = executed_plan(features.feature_target_split(spark, data_dir))
    (scan,) = find_order_scans(plan)
    assert "PushedFilters: [IsNotNull(order_date), IsNotNull(sales)]" in scan
    assert (
        "struct<order_date:timestamp_ntz,store_id:bigint,sales:decimal(18,4)>" in scan
    )
    assert count_shuffles(plan) == 2
    assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_sparsity_is_repartitioned_and_has_no_aggregate_in_last_stage(
    spark, awkward_dir, executed_plan
):
    sparsity_df = series.series_sparsity(spark, awkward_dir)
    plan = executed_plan(sparsity_df)
    last_stage = plan.partition("Exchange")[0]
    assert "Aggregate" not in last_stage and last_stage.count("Sort [") == 1
    assert sparsity_df.rdd.getNumPartitions() == get_task_count(spark)
    assert count_shuffles(plan) == 2 and "partial_sum" in plan.rpartition("Exchange")[2]


def test_forecast_comparison_shuffles_only_the_forecast(spark, data_dir, executed_plan):
    plan = executed_plan(dashboard.executive_summary(spark, data_dir))
    assert count_shuffles(plan) == 3 and "Join" not in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_predictions_are_computed_in_jvm_and_never_shuffled(
    spark, data_dir, executed_plan
):
    plan = executed_plan(saved_models.forecast_overlay(spark, data_dir))
    assert count_shuffles(plan) == 3 and "Python" not in plan


def test_backtest_fits_each_model_once(spark, awkward_dir, executed_plan):
    plan = executed_plan(training.rolling_origin_backtest(spark, awkward_dir))
    assert plan.count("ArrowEvalPython") == 1 and len(find_order_scans(plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        dashboard.region_rollup,
        forecasts.champion_forecast,
        forecasts.region_category_forecast,
        forecasts.short_series_fallback,
        issued.forecast_category_allocation,
        issued.variance_root_cause,
        training.tune_trend_flexibility,
    ],
)
def test_order_lines_are_read_once_and_never_cross_joined(
    spark, data_dir, executed_plan, query
):
    plan = executed_plan(query(spark, data_dir))
    assert len(find_order_scans(plan)) == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_merge_uses_skew_join_for_heavily_duplicated_key(
    spark, configure, executed_plan
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 9 = 0, id, 1) AS row_id", "id"
    )
    messages = [
        make_feed_message(i, "2020-01-01", i, "1/1/2020", "1") for i in range(99)
    ]
    plan = executed_plan(
        merge_feed(skewed_df, make_df(spark, "order_feed", messages)).rows
    )
    assert re.search(r"SortMergeJoin\(skew=true\).*LeftAnti", plan)


def test_merge_does_not_shuffle_unmatched_order_lines(spark, data_dir, executed_plan):
    lines = inputs.order_lines(spark, data_dir)
    feed = inputs.order_feed(spark, data_dir)
    plan = executed_plan(merge_feed(lines, feed).rows)
    above_scan = plan[plan.index("Union") : plan.index(*find_order_scans(plan))]
    assert "Exchange" not in above_scan and "Sort" not in above_scan

    candidates_df, unmatched_df = split_by_keys(lines, feed, "row_id")
    assert unmatched_df.join(feed, "row_id").isEmpty()
    assert (
        candidates_df.join(feed, "row_id", "left_anti").count()
        < 0.01 * unmatched_df.count()
    )
