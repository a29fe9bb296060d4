"""Test skew-safe operators against brute-force results, using small slices to exercise boundaries."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead

from quotemill.operators.joins import join_lookup
from quotemill.operators.numbering import with_row_numbers, build_sorted_series
from quotemill.operators.percentiles import exact_percentiles
from quotemill.operators.series import Series, as_of_join
from quotemill.operators.smoothing import with_exponential_averages
from quotemill.session import settings_applied
from tests.comparing import assert_rows_equal, collect_sorted_rows

SCHEMA = "key STRING, at BIGINT, value BIGINT"
SERIES = Series(["key"], "at", slice_width=16)


def make_rows(unique: bool) -> list[tuple]:
    rng = random.Random(1)
    sample = rng.sample if unique else rng.choices
    row_counts = {"hot": 300, "sparse": 25, "single": 1, None: 40}
    return [
        (key, position, rng.choice([None, *range(-5, 30)]))
        for key, row_count in row_counts.items()
        for position in sample(range(-200, 200), k=row_count)
    ]


def expected_aggregates(values: list) -> tuple:
    non_null = [value for value in values if value is not None]
    return (sum(non_null), min(non_null), max(non_null)) if non_null else (None,) * 3


AGGREGATES = {
    "total": ("sum", "value"),
    "least": ("min", "value"),
    "most": ("max", "value"),
}


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing and shrink Arrow batches so small inputs span partitions and batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings_applied(spark, settings):
        yield


@pytest.mark.parametrize("strictly_before", [False, True])
def test_running_aggregates(frame, strictly_before):
    rows = make_rows(unique=False)
    result_df = SERIES.running(frame(SCHEMA, rows), AGGREGATES, strictly_before)
    expected = [
        (
            key,
            position,
            *expected_aggregates(
                [v for k, p, v in rows if k == key and p <= position - strictly_before]
            ),
        )
        for key, position, _ in rows
    ]
    assert_rows_equal(result_df.select("key", "at", *AGGREGATES), expected)


def test_trailing_aggregates(frame):
    rows = make_rows(unique=False)
    result_df = SERIES.trailing(frame(SCHEMA, rows), AGGREGATES)
    expected = [
        (
            key,
            position,
            *expected_aggregates(
                [v for k, p, v in rows if k == key and position - 16 < p <= position]
            ),
        )
        for key, position, _ in rows
    ]
    assert_rows_equal(result_df.select("key", "at", *AGGREGATES), expected)


def test_trailing_preserves_and_isolates_rows_with_null_position(frame, many_tasks):
    rows = [("a", None, 1), ("a", None, 2), ("a", 0, 4), (None, None, 8)]
    result_df = SERIES.trailing(frame(SCHEMA, rows), AGGREGATES)
    assert_rows_equal(result_df.select("key", "at", "value"), rows)
    assert_rows_equal(result_df.filter("at = 0").select(*AGGREGATES), [(4, 4, 4)])


@pytest.mark.parametrize("kind", ["FLOAT", "DOUBLE"])
def test_trailing_shuffles_floating_point_keys_once(frame, many_tasks, capsys, kind):
    rows = [(0.0, 15, 1), (-0.0, 16, 2), (math.nan, 15, 4), (-math.nan, 16, 8)]
    result_df = SERIES.trailing(frame(SCHEMA.replace("STRING", kind), rows), AGGREGATES)
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(
        result_df.select("value", "total"), [(1, 1), (2, 3), (4, 4), (8, 12)]
    )


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_trailing_uses_configured_shuffle_partition_count(spark, frame, setting):
    with settings_applied(spark, {f"spark.sql.{setting}": "13"}):
        result_df = SERIES.trailing(frame(SCHEMA, make_rows(unique=True)), AGGREGATES)
        assert result_df.rdd.getNumPartitions() == 13


@pytest.mark.parametrize("reach", [1, 2, 5])
def test_neighbours_match_native_lag_and_lead(frame, reach):
    def build_lag_lead_columns(window):
        return {
            "back": lag("at", reach).over(window),
            "ahead": lead("at", reach).over(window),
        }

    df = frame(SCHEMA, make_rows(unique=True))
    expected_df = df.withColumns(
        build_lag_lead_columns(Window.partitionBy("key").orderBy("at"))
    )
    assert_rows_equal(
        SERIES.neighbours(df, reach, build_lag_lead_columns).select(
            *expected_df.columns
        ),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_join(frame, ahead):
    start = datetime(2025, 1, 1)
    rows = [
        (key, start + timedelta(minutes=position), value)
        for key, position, value in make_rows(False)
    ]
    left_rows = [row[:2] for row in rows[::3]]
    right_rows = rows[1::2]
    result_df = as_of_join(
        frame("key STRING, at TIMESTAMP", left_rows),
        frame("key STRING, at TIMESTAMP, value BIGINT", right_rows),
        ["key"],
        "at",
        AGGREGATES,
        ahead,
    )
    expected = [
        (
            key,
            timestamp,
            *expected_aggregates(
                [
                    v
                    for k, t, v in right_rows
                    if key and k == key and (t > timestamp) == ahead
                ]
            ),
        )
        for key, timestamp in left_rows
    ]
    assert_rows_equal(result_df, expected)


def test_sorted_series_splits_ties_on_first_sort_column_across_slices(
    spark, many_tasks
):
    tied_df = spark.range(400).selectExpr("'hot' AS key", "0 AS at", "id")
    sorted_df, series = build_sorted_series(tied_df, ["key"], ["at", desc("id")])
    running_counts_df = series.running(sorted_df, {"n": ("sum", "1L")})
    assert_rows_equal(
        running_counts_df.select("id", "n"), [(i, 400 - i) for i in range(400)]
    )
    assert (
        running_counts_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 150
    )


def test_rows_are_numbered_across_partitions(frame, many_tasks):
    rows = [row for row in make_rows(unique=True) if row[0]]
    numbered_df = with_row_numbers(
        frame(SCHEMA, rows).orderBy("key", "at"), {"n": "key"}
    )
    expected = [
        (*row, sum(k == row[0] and p < row[1] for k, p, _ in rows)) for row in rows
    ]
    assert_rows_equal(numbered_df.select("key", "at", "value", "n"), expected)


def test_exact_percentiles(frame):
    rows = [row for row in make_rows(unique=False) if row[0]]
    percentiles = [1, 50, 95, 100]
    expected = []
    for key in {key for key, _, value in rows if value is not None}:
        values = sorted(value for k, _, value in rows if k == key and value is not None)
        expected.append(
            (key, *(values[math.ceil(p * len(values) / 100) - 1] for p in percentiles))
        )
    assert_rows_equal(
        exact_percentiles(frame(SCHEMA, rows), ["key"], "value", percentiles, 4),
        expected,
    )


@pytest.mark.parametrize(
    "broadcast_limit, hot_rows",
    [(10**6, 1), (0, 50), (0, 10**6)],
    ids=["small", "split", "cold"],
)
def test_lookup_join_does_not_drop_or_duplicate_rows(frame, broadcast_limit, hot_rows):
    rows, labels = make_rows(unique=False), {"hot": "h", "sparse": "s", "absent": "a"}
    rows += [(None, 0, 0)] * 60
    lookup_df = frame("key STRING, label STRING", labels.items())
    joined_df = join_lookup(
        frame(SCHEMA, rows), lookup_df, ["key"], "left", broadcast_limit, hot_rows
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*row, labels.get(row[0])) for row in rows
    )


def test_large_lookup_is_not_replicated_and_hot_key_stays_distributed(spark, capsys):
    facts_df = spark.range(0, 6000, 1, 4).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS label")
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(
            facts_df, lookup_df, ["key"], broadcast_limit=0, hot_rows=100
        )
        actual = collect_sorted_rows(
            joined_df.selectExpr("key", "label", "spark_partition_id()")
        )
        joined_df.explain()
    assert [row[:2] for row in actual] == [
        (key, -key) for (key,) in collect_sorted_rows(facts_df)
    ]
    assert (
        list(
            Counter(
                partition_id for key, _, partition_id in actual if key == 0
            ).values()
        )
        == [500] * 4
    )
    assert "Generate" not in capsys.readouterr().out


def test_exponential_averages_carry_state_across_batches(frame, many_tasks):
    rows = sorted(
        (key, position, value or 0)
        for key, position, value in make_rows(unique=True)
        if key
    )
    expected, state_by_key = [], {}
    for key, position, value in rows:
        ema, ema_of_ema = state_by_key.get(key, (value, value))
        ema += 0.25 * (value - ema)
        state_by_key[key] = ema, ema_of_ema + 0.5 * (ema - ema_of_ema)
        expected.append((key, position, value, *state_by_key[key]))
    ema_specs = {"once": ("value", 0.25), "twice": ("once", 0.5)}
    assert_rows_equal(
        with_exponential_averages(frame(SCHEMA, rows), "key", "at", ema_specs), expected
    )
