"""Test the generic operators' default and large-scale code paths against brute-force results."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from lanewise.operators.joins import filter_known_keys, lookup_join
from lanewise.operators.ordering import running_sums
from lanewise.operators.quantiles import (
    compute_order_statistics,
    overall_order_statistics,
    discrete_quantile,
)
from lanewise.operators.sizes import fits_broadcast, repartition_if_small
from lanewise.operators.spans import merge_intervals
from lanewise.operators.throttle import throttle_event_times
from lanewise.operators.time_joins import as_of_join, nearest_join
from lanewise.storage.scratch import materialize
from tests.support.tables import collect_rows, utc
from tests.support.work import rows_moved

START = utc("2024-03-01")


def at(minutes):
    return START + timedelta(minutes=minutes)


def count_row_tuples(df, *columns):
    return Counter(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def test_fits_broadcast_requires_known_small_size(spark):
    unknown_size_df = spark.createDataFrame([(1,)], "key int")
    assert fits_broadcast(materialize(unknown_size_df))
    assert not fits_broadcast(unknown_size_df)
    assert not fits_broadcast(spark.range(10**10).filter("id = 1"))


def test_repartitions_only_small_inputs(spark):
    small_df, large_df = (
        spark.range(size, numPartitions=1) for size in (10**5, 10**12)
    )
    assert repartition_if_small(small_df, "id").rdd.getNumPartitions() > 1
    assert repartition_if_small(large_df, "id") is large_df


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_does_not_drop_or_duplicate_rows(as_if_huge, match_nulls):
    df = as_if_huge.createDataFrame([(1,)] * 50 + [(2,), (None,)], "key int")
    lookup_rows = [(1, "hot"), (None, "null"), (3, "idle")]
    lookup_df = as_if_huge.createDataFrame(lookup_rows, "key int, name string")
    joined_df = lookup_join(df, lookup_df, ["key"], "left", match_nulls=match_nulls)
    null_match = "null" if match_nulls else None
    assert count_row_tuples(joined_df, "key", "name") == {
        (1, "hot"): 50,
        (2, None): 1,
        (None, null_match): 1,
    }


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(1600, numPartitions=16).selectExpr("id DIV 1600 AS key")
    joined_df = lookup_join(df, session.range(5).toDF("key"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1600 and max(partition_sizes) <= 500


def test_salted_lookup_replicates_only_hot_key_lookup_row(as_if_huge, tmp_path):
    df = as_if_huge.range(3000).selectExpr("id", "int(IF(id % 3 = 0, 0, id)) AS key")
    joined_df = lookup_join(df, as_if_huge.range(3000).toDF("key"), ["key"])
    with rows_moved(as_if_huge, tmp_path / "log") as metrics:
        assert len(joined_df.collect()) == 3000
    assert 6000 < metrics["shuffled"] < 6050


def test_filter_known_keys_avoids_shuffle_with_large_lookup(spark, capsys):
    df = spark.createDataFrame([(1,), (1,), (-5,), (None,)], "id bigint")
    matched_df = filter_known_keys(df, spark.range(2_000_000), "id")
    matched_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert count_row_tuples(matched_df, "id") == {(1,): 2}


def test_running_sums_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    sums_df = running_sums(session.range(300), [desc("id")], {"sum": col("id")})
    descending_ids = range(299, -1, -1)
    assert {row.id: row.sum for row in sums_df.collect()} == dict(
        zip(descending_ids, accumulate(descending_ids), strict=True)
    )
    assert count_row_tuples(sums_df, "sum_total") == {(sum(descending_ids),): 300}


def test_order_statistics_are_exact_in_small_and_large_groups(as_if_huge):
    rng = random.Random(1)
    groups = {
        "dense": [1000 + rng.random() * 1e-7 for _ in range(200)],
        None: [rng.choice([-1e300, -2.5, 0.0, 1e-300, 7.0, None]) for _ in range(200)],
        "small": [3.0, None, 1.0, 2.0],
        "void": [None] * 50,
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = materialize(as_if_huge.createDataFrame(pairs, "key string, x double"))
    quantiles = {"q1": 0.25, "top": 1.0}
    statistics = {name: discrete_quantile("x", q) for name, q in quantiles.items()}

    def brute_force_quantiles(values):
        sorted_values = sorted(value for value in values if value is not None) or [None]
        return tuple(
            sorted_values[math.ceil(len(sorted_values) * q) - 1]
            for q in quantiles.values()
        )

    expected = Counter(
        (key, *brute_force_quantiles(values)) for key, values in groups.items()
    )
    assert (
        count_row_tuples(
            compute_order_statistics(df, ["key"], statistics), "key", *quantiles
        )
        == expected
    )
    overall = overall_order_statistics(df, statistics)
    assert tuple(overall.values()) == brute_force_quantiles(value for _, value in pairs)


def test_merge_intervals_handles_exact_max_gap_and_nested_intervals(spark):
    bounds = [(0, 60), (10, 20), (75, 80), (96, 96)]
    intervals_df = spark.createDataFrame(
        [(1, at(start), at(end)) for start, end in bounds],
        "key int, start_ts timestamp, end_ts timestamp",
    )
    merged_df = merge_intervals(
        intervals_df, ["key"], timedelta(minutes=15), F.count("*").alias("parts")
    )
    assert set(count_row_tuples(merged_df, "start_ts", "end_ts", "parts")) == {
        (at(0), at(80), 3),
        (at(96), at(96), 1),
    }


def test_throttle_event_times_matches_sequential_scan(as_if_huge):
    rng = random.Random(2)
    events = [(key, at(rng.randrange(400))) for key in [1] * 150 + [2] * 20]
    expected = []
    for key, time in sorted(events):
        if (
            not expected
            or expected[-1][0] != key
            or time - expected[-1][1] >= at(30) - START
        ):
            expected.append((key, time))
    df = materialize(as_if_huge.createDataFrame(events, "key int, time timestamp"))
    throttled_df = throttle_event_times(df, ["key"], "time", timedelta(minutes=30))
    assert count_row_tuples(throttled_df, "key", "time") == Counter(expected)


def make_random_events(seed, count):
    rng = random.Random(seed)
    offset_minutes = [0, 0, 0, 700, -900_000]
    return [
        (
            rng.choice([1, 1, 2, None]),
            at(rng.randrange(-40, 40) + rng.choice(offset_minutes)),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_regardless_of_time_gap(spark, forward):
    left_rows = [*make_random_events(3, 120), (3, START), (1, None)]
    right_rows = set(make_random_events(4, 25))

    def find_match(key, time):
        candidates = [t for k, t in right_rows if None not in (key, time) and k == key]
        if forward:
            return min((t for t in candidates if t >= time), default=None)
        return max((t for t in candidates if t <= time), default=None)

    left_df = spark.createDataFrame(left_rows, "key int, time timestamp")
    right_df = spark.createDataFrame(list(right_rows), "key int, recorded timestamp")
    joined_df = as_of_join(
        left_df, right_df, ["key"], "time", "recorded", forward=forward
    )
    expected = Counter((key, time, find_match(key, time)) for key, time in left_rows)
    assert count_row_tuples(joined_df, "key", "time", "recorded") == expected


def test_nearest_join_respects_tolerance_and_breaks_ties_by_id(spark):
    tolerance = timedelta(minutes=2)
    left_rows = make_random_events(5, 150)
    right_rows = [
        (key, time, -i) for i, (key, time) in enumerate(make_random_events(6, 90))
    ]

    def find_match(key, time):
        candidates = [
            (abs(t - time), record_id)
            for k, t, record_id in right_rows
            if key and k == key
        ]
        return min(
            (pair for pair in candidates if pair[0] <= tolerance), default=(None, None)
        )[1]

    joined_df = nearest_join(
        spark.createDataFrame(left_rows, "key int, time timestamp"),
        spark.createDataFrame(right_rows, "key int, recorded timestamp, id int"),
        ["key"],
        "time",
        "recorded",
        tolerance=tolerance,
        record_id="id",
    )
    expected = Counter((key, time, find_match(key, time)) for key, time in left_rows)
    assert count_row_tuples(joined_df, "key", "time", "id") == expected
