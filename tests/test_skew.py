"""Test that splitting hot keys preserves results and bounds group sizes."""

import random
import time
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.invented import make_df
from tickloom import settings
from tickloom.operators import skew
from tickloom.operators.components import connected_components
from tickloom.operators.percentiles import exact_percentiles
from tickloom.operators.recurrence import LinearRecurrence, scan
from tickloom.operators.series import (
    Series,
    running_count,
    running_last,
    running_max,
    running_product,
)
from tickloom.operators.trades import trades_asof_indicators, join_trades_to_bars

SCHEMA = "key string, time bigint, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return two long series (one with a null key, one mostly duplicates) and two short ones."""
    rng = random.Random(1)
    sizes = {None: 400, "hot": 300, "short": 30, "single": 1}
    rows = [
        (key, step, rng.choice([None, rng.random()]))
        for key, size in sizes.items()
        for step in range(size)
    ]
    return rows + [("hot", 150, 0.5)] * 500


@contextmanager
def spark_settings(spark, values: dict[str, object]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def with_all_column_kinds(series: Series) -> Series:
    value = F.col("value")
    return (
        series.with_frames(
            lambda window: {"nearby": F.sum(value).over(window.rowsBetween(-40, 20))},
            before=40,
            after=20,
        )
        .with_running(
            position=running_count(),
            highest=running_max(value),
            latest=running_last(F.when(value > 0.95, value)),
            growth=running_product(1 + value / 100),
        )
        .with_recurrences(
            faded=LinearRecurrence(F.lit(0.999), F.coalesce(value, F.lit(0.0)))
        )
    )


@pytest.mark.parametrize("slots", [skew.SLOTS, 1])
def test_split_series_match_unsplit_results(spark, rows, request, monkeypatch, slots):
    df = make_df(spark, rows, SCHEMA).repartition(3)
    unsplit = Series.of(df, ["key"], ["time", "value"])
    assert unsplit.cut is None
    expected = with_all_column_kinds(unsplit).rows().collect()

    request.getfixturevalue("tight_limits")
    monkeypatch.setattr(skew, "SLOTS", slots)
    assert_same_rows(
        with_all_column_kinds(Series.of(df, ["key"], ["time", "value"])).rows(),
        map(tuple, expected),
    )


def test_split_series_recover_from_lost_shuffle_output(spark, rows, request):
    df = make_df(spark, rows, SCHEMA).repartition(3)
    expected = (
        with_all_column_kinds(Series.of(df, ["key"], ["time", "value"]))
        .rows()
        .collect()
    )
    request.getfixturevalue("tight_limits")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_shuffle_outputs() -> None:
        """Unregister map outputs as the scheduler does on executor loss; a fourth loss could abort a stage."""
        for _ in range(3):
            time.sleep(0.8)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_outputs)
        actual = (
            with_all_column_kinds(Series.of(df, ["key"], ["time", "value"]))
            .rows()
            .collect()
        )
        future.result()
    assert_same_rows(map(tuple, actual), map(tuple, expected))


def test_segment_size_is_bounded_even_with_duplicate_rows(spark, rows, tight_limits):
    segments_df = Series.of(
        make_df(spark, rows, SCHEMA), ["key"], ["time", "value"]
    ).segments(before=19)
    assert segments_df.where(~F.col("is_borrowed")).count() == len(rows)
    (max_segment_rows,) = (
        segments_df.groupBy("key", "segment").count().agg(F.max("count")).first()
    )
    assert max_segment_rows <= settings.max_group_rows(spark) // 4


@pytest.mark.parametrize(
    ("counts", "hot"),
    [([241] * 5, 5), ([100] * 5, 0), ([100, 50, 50, 50, 50], 1), ([48, 1], 0)],
    ids=["over the limit", "even", "a third", "too small to matter"],
)
def test_detects_hot_keys_by_row_count_or_share(spark, tight_limits, counts, hot):
    hot_keys_df = skew.find_hot_keys(
        make_df(spark, list(enumerate(counts)), "key int, count bigint"), ["key"]
    )
    assert (hot_keys_df.count() if hot_keys_df else 0) == hot


def test_splits_many_hot_keys_and_leaves_small_keys_unsplit(spark, tight_limits):
    key = F.when(F.col("id") < 1500 * 250, F.col("id") % 1500).otherwise(F.col("id"))
    df = spark.range(0, 1500 * 250 + 20, numPartitions=4).select(key.alias("key"), "id")
    series = Series.of(df, ["key"], ["id"])
    assert (series.wholes[0].count(), series.cut.select("key").distinct().count()) == (
        20,
        1500,
    )

    joined_df = skew.attach(df, spark.range(1500).toDF("key"), ["key"])
    assert joined_df.count() == 1500 * 250
    salt_counts_df = skew.with_salt_counts(
        df, ["key"], skew.find_hot_keys(df.groupBy("key").count(), ["key"])
    )
    assert salt_counts_df.where("_parts > 1").count() == 1500 * 250


def test_series_is_not_split_when_small_after_deduplication(spark, tight_limits):
    duplicates_df = make_df(
        spark, [("hot", 1, 0.5), ("hot", 2, 0.5)] * 200 + [("short", 1, 0.5)], SCHEMA
    )
    series = Series.of(
        duplicates_df, ["key"], ["time"], dedupe=lambda df: df.distinct()
    )
    assert series.cut is None
    indexed_df = series.with_place().rows().select("key", "time", "place", "last_place")
    assert_same_rows(
        indexed_df, [("hot", 1, 0, 1), ("hot", 2, 1, 1), ("short", 1, 0, 0)]
    )


@pytest.mark.parametrize(
    "dedupe", [None, lambda df: df.distinct()], ids=["all rows", "distinct rows"]
)
def test_partition_size_is_bounded_with_many_short_series(spark, dedupe):
    df = spark.range(0, 8000, numPartitions=2).select(
        (F.col("id") % 1600).alias("key"), "id"
    )
    with spark_settings(spark, {"spark.tickloom.taskRows": 500}):
        counted_df = (
            Series.of(df, ["key"], ["id"], dedupe=dedupe)
            .with_running(position=running_count())
            .rows()
        )
        actual = counted_df.select(
            "id", "position", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in actual) == [
        (i, i // 1600 + 1) for i in range(8000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 1000


def test_asof_join_matches_trades_to_latest_bars_with_bounded_partitions(spark):
    row_id = F.col("id")
    symbol = (F.col("id") % 1000).cast("string").alias("symbol")
    minute = F.floor(row_id / 1000)
    df = spark.range(0, 3000, numPartitions=2)
    bars_df = df.select(
        symbol,
        F.timestamp_seconds(60 * minute).alias("bar_time"),
        (minute + 1.0).alias("close_price"),
    )
    trade_cols = (
        F.timestamp_seconds(60 * minute).alias("trade_time"),
        F.lit(1.0).alias("price"),
        F.lit(1).alias("trade_size"),
    )
    ticks_df = df.select(row_id.alias("trade_id"), symbol, *trade_cols)
    with spark_settings(spark, {"spark.tickloom.taskRows": 1000}):
        joined_df = trades_asof_indicators(
            ticks_df.union(ticks_df), bars_df.union(bars_df)
        )
        actual = joined_df.select(
            "trade_id", "close_price", "sma_20", F.spark_partition_id().alias("task")
        ).collect()
    expected = [
        (i, *[(None, None), (1.0, 1.0), (2.0, 1.5)][i // 1000]) for i in range(3000)
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < 500


def test_percentiles_of_large_and_small_groups_are_exact(spark, rows, tight_limits):
    quantiles = {"least": 0.0, "low": 0.013, "middle": 0.5, "most": 1.0}
    groups = brute_force.group_rows(row for row in rows if row[2] is not None)
    expected = [
        (
            key,
            *map(
                float, np.quantile([row[2] for row in group], list(quantiles.values()))
            ),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(make_df(spark, rows, SCHEMA), ["key"], "value", quantiles),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_attach_without_broadcast_matches_plain_join(spark, rows, tight_limits, how):
    df = make_df(spark, rows, SCHEMA)
    lookup_df = make_df(
        spark, [(None, 1), ("short", 2), ("other", 3)], "key string, fact int"
    )
    expected = skew.join_on(df, lookup_df, ["key"], how).collect()
    assert_same_rows(skew.attach(df, lookup_df, ["key"], how), map(tuple, expected))


def test_salted_join_distributes_hot_key_when_right_side_is_aggregated(
    spark, tight_limits
):
    df = spark.range(0, 6000, numPartitions=2).select(
        F.least("id", F.lit(10)).alias("key"), "id"
    )
    counts_df = df.groupBy("key").count()
    hot_keys_df = skew.find_hot_keys(counts_df, ["key"])
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = skew.salted_join(
            df, counts_df, ["key"], "inner", hot_keys_df, salt=F.hash("id")
        )
        actual = joined_df.select(
            "id", "count", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in actual) == [
        (i, 1 if i < 10 else 5990) for i in range(6000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 3000


def test_each_trade_joins_its_bar_once_with_skewed_join_key(spark, tight_limits):
    minute = datetime(2024, 3, 11, 14, 30, tzinfo=UTC)
    trades = [
        (i, "HOT" if i < 600 else "LONE", minute, 9.0 + i % 3, 1) for i in range(601)
    ]
    ticks_df = make_df(
        spark,
        trades * 2,
        "trade_id bigint, symbol string, trade_time timestamp, price double, trade_size int",
    )
    bar_schema = (
        "symbol string, bar_time timestamp, low_price double, high_price double"
    )
    joined_df = join_trades_to_bars(
        ticks_df, make_df(spark, [("HOT", minute, 9.5, 10.5)] * 2, bar_schema)
    )
    expected = [(i, ("below", "inside", "above")[i % 3]) for i in range(600)]
    assert_same_rows(
        joined_df.select("trade_id", "verdict"), [*expected, (600, "no_bar")]
    )


def test_connected_components_merge_across_split_hub_nodes(spark, tight_limits):
    # Cover both label directions: the first hub's ID is lower than its leaves' IDs, and the second's is higher.
    edges = [(1000, leaf) for leaf in range(1001, 1600)] + [
        (5000, leaf) for leaf in range(600)
    ]
    edges += [(1000, 599), (-2, -1)]
    expected = [(node, 0) for node in (*range(1, 600), *range(1000, 1600), 5000)]
    assert_same_rows(
        connected_components(make_df(spark, edges, "one bigint, other bigint")),
        [*expected, (-1, -2)],
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = [f"n{i:03d}" for i in range(120)]
    random.Random(3).shuffle(chain)
    star = [("z", f"s{i:02d}") for i in range(50)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        ("self", "self"),
        ("b", "a"),
        ("a", "b"),
    ]
    expected = [(node, "n000") for node in chain if node != "n000"] + [
        (node, "s00") for _, node in star[1:]
    ]
    actual_df = connected_components(make_df(spark, edges, "one string, other string"))
    assert_same_rows(actual_df, [*expected, ("z", "s00"), ("b", "a")])


@given(
    st.lists(
        st.tuples(st.sampled_from([0.0, 0.5, 13 / 14, 1.0]), st.floats(0, 1e6)),
        max_size=70,
    )
)
def test_scan_matches_sequential_recurrence(terms):
    expected, value = [], 0.0
    for decay, increment in terms:
        expected.append(value := decay * value + increment)
    assert scan(
        [decay for decay, _ in terms], [increment for _, increment in terms]
    ).tolist() == pytest.approx(expected)


def test_scan_overflow_does_not_propagate_to_next_series():
    assert scan([0.0, 0.5, 0.0, 0.5], [np.inf, 1.0, 2.0, 1.0]).tolist() == [
        np.inf,
        np.inf,
        2.0,
        2.0,
    ]
