"""Query plan tests that catch regressions which leave results correct but perform badly at scale."""

import re

import pytest

from quotemill.catalog import jobs
from quotemill.operators import joins
from quotemill.schemas import PRICE_FIELDS
from quotemill.streaming.live_bars import build_finalized_bars
from tests.feeding import Feed
from tests.snapshots import generate_edge_case_tables

JOBS = jobs()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str, run: bool = False) -> str:
        result = JOBS[name](spark, sample_dir)
        if run:
            result.collect()
        result.explain("simple" if run else "formatted")
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def get_slice_shuffle_columns(plan: str) -> list[set[str]]:
    """Return the input columns of each shuffle partitioned by slice in a formatted plan."""
    inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(slice#", plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize(
    "name", ["json_parse", "producer_clock_offsets", "precision_loss_audit"]
)
def test_messages_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(StructField") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("name", ["json_encode", "json_parse_dynamic", "quote_enrich"])
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_daily_returns_use_column_pruning_filter_pushdown_and_hash_aggregation(plan_of):
    plan = plan_of("daily_returns")
    assert "ReadSchema: struct<symbol:string,price:float,timestamp:string>" in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan)
    assert "SortAggregate" not in plan


def test_top_movers_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_movers"))


@pytest.mark.parametrize(
    "name",
    [
        "history_rollup",
        "price_validity_intervals",
        "time_weighted_price",
        "trailing_price_stats",
    ],
)
def test_branches_share_one_scan_without_joins(plan_of, name):
    plan = plan_of(name, run=True)
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "day_range_violations",
        "failed_poll_fallback",
        "feed_outages",
        "max_drawdown",
        "out_of_order_audit",
        "price_spikes",
        "price_validity_intervals",
        "time_weighted_price",
        "trailing_price_stats",
    ],
)
def test_series_are_shuffled_by_slice(plan_of, name, monkeypatch):
    def explain_and_materialize(
        lookup, *args, original_materialize=joins.materialize_measured
    ):
        lookup.explain("formatted")
        return original_materialize(lookup, *args)

    monkeypatch.setattr(joins, "materialize_measured", explain_and_materialize)
    plan = plan_of(name)
    assert re.search(r"hashpartitioning\(slice#\w+, symbol#", plan)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


def test_trailing_prices_shuffle_preaggregated_ticks_without_window_inputs(plan_of):
    plan = plan_of("trailing_price_stats")
    assert get_slice_shuffle_columns(plan) == [
        {"symbol", "timestamp", "price", "slice", "carried"}
    ]
    assert plan.index("partial_max") < plan.index("hashpartitioning")


def test_validity_intervals_shuffle_preaggregated_ticks_with_one_time_column(plan_of):
    plan = plan_of("price_validity_intervals")
    assert (
        get_slice_shuffle_columns(plan)
        == [{"symbol", "timestamp", "price", "slice"}] * 2
    )
    assert plan.index("partial_max") < plan.index("hashpartitioning")
    executed_plan = plan_of("price_validity_intervals", run=True)
    assert re.search(r"ReusedExchange .*hashpartitioning\(slice#", executed_plan)


def test_live_bars_are_preaggregated_and_shuffled_without_window_bounds(
    spark, tmp_path, capsys
):
    harness = Feed(spark, tmp_path)
    harness.deliver(generate_edge_case_tables()["topic_messages"])
    messages = harness.run.read(harness.topic)
    query = (
        build_finalized_bars(messages)
        .writeStream.format("noop")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\n.*HashAggregate", plan)
    assert [re.findall(r"(\w+)#", keys) for keys in shuffle_keys] == [
        ["symbol", "last_instant"],
        ["symbol", "last_instant", "elapsed", *PRICE_FIELDS],
    ]
    assert plan.count("Exchange") == 2
