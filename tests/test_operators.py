"""Tests comparing the generic operators with brute force on hot keys, duplicates and ties."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import accumulate, permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    nullif,
    sort_array,
    spark_partition_id,
    timestamp_seconds,
)

from tasteloom.functions.vectors import dot
from tasteloom.kernels.ordered_pairs import count_ascending_pairs
from tasteloom.operators.as_of import join_next_event
from tasteloom.operators.components import connected_components
from tasteloom.operators.ordered_pairs import count_concordant_pairs
from tasteloom.operators.ordering import with_position, with_running_sum
from tasteloom.operators.skew import KeyProfile, lookup_join
from tasteloom.operators.splits import (
    TuningSplit,
    leave_last_out,
    random_split,
    tuning_split,
    with_tuning_split_label,
)
from tasteloom.session import create_small_df
from tests import brute_force
from tests.support import (
    make_large_scale_settings,
    get_physical_plan,
    make_ratings_df,
    rows_of,
    settings,
)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def half_copies(spark):
    """Return a skewed DataFrame of 4,000 rows, half of them exact duplicates with key 0."""
    return spark.range(4000, numPartitions=16).selectExpr("id * (id % 2) AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, half_copies, either_way, how):
    lookup_df = spark.range(0, 3000, 3).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = lookup_join(half_copies, lookup_df, "key", how)
    assert rows_of(joined) == rows_of(half_copies.join(lookup_df, "key", how))


def test_lookup_join_shuffles_large_table_and_salts_hot_key(spark, half_copies):
    lookup_df = spark.range(4000).select(col("id").alias("key"), lit(1).alias("value"))
    with settings(spark, make_large_scale_settings(task_rows=50)):
        joined = lookup_join(half_copies, lookup_df, "key")
        assert "SortMergeJoin" in get_physical_plan(joined)
        assert (
            max_partition_fraction(joined)
            < 0.25
            < max_partition_fraction(half_copies.join(lookup_df, "key"))
        )


def test_lookup_join_distributes_null_keys_across_partitions(spark, half_copies):
    df = half_copies.select(nullif("key", lit(0)).alias("key"))
    with settings(spark, make_large_scale_settings(task_rows=50)):
        joined = lookup_join(
            df, spark.range(9).selectExpr("id AS key", "id"), "key", "left"
        )
        assert joined.count() == 4000
        assert max_partition_fraction(joined) < 0.25


def test_key_profile_counts_rows_keys_and_shards(spark, half_copies):
    with settings(spark, make_large_scale_settings(task_rows=300)):
        profile = KeyProfile(half_copies, "key")
    assert (profile.n_rows, profile.n_keys, rows_of(profile.hot)) == (
        4000,
        2001,
        [(0, 7)],
    )


def test_positions_are_contiguous_and_duplicates_span_partitions(spark, half_copies):
    with settings(spark, make_large_scale_settings(task_rows=50)):
        numbered = with_position(half_copies, [desc("key")], "position")
        assert max_partition_fraction(numbered) < 0.25
    keys = sorted((row.key for row in half_copies.collect()), reverse=True)
    assert rows_of(numbered["position", "key"]) == list(enumerate(keys))


def test_running_sum(spark, either_way):
    df = spark.range(500).withColumn("n", col("id") % 7)
    summed = with_running_sum(df.repartition(5), ["id"], "n", "total")
    assert [row[-1] for row in rows_of(summed)] == list(
        accumulate(n % 7 for n in range(500))
    )


def test_ordering_handles_empty_input(spark):
    assert with_position(spark.range(0), ["id"], "position").isEmpty()
    assert with_running_sum(spark.range(0), ["id"], "id", "total").isEmpty()


@given(
    st.lists(
        st.tuples(*(st.integers(0, max_value) for max_value in (2, 6, 9, 3))),
        min_size=1,
    )
)
def test_ascending_pairs_kernel(points):
    expected = np.zeros(max(point[0] for point in points) + 1)
    for (group, x, y, weight), other in permutations(points, 2):
        expected[group] += (
            weight * other[3] * (group == other[0] and x < other[1] and y < other[2])
        )
    assert list(count_ascending_pairs(*np.array(points).T)) == list(expected)


def test_concordant_pairs(spark, either_way):
    rng = Random(1)
    group_sizes = {"hot": 300, "warm": 90, "small": 7, "single": 1}
    points = [
        (key, rng.choice([0.0, -0.0, 1.0, rng.random()]), rng.randrange(n // 20 + 2))
        for key, n in group_sizes.items()
        for _ in range(n)
    ]
    expected = dict.fromkeys(group_sizes, 0)
    for a, b in permutations(points, 2):
        expected[a[0]] += a[0] == b[0] and a[1] < b[1] and a[2] < b[2]
    df = create_small_df(spark, points, "name string, score double, stars double")
    assert (
        dict(count_concordant_pairs(df, "name", "score", "stars").collect()) == expected
    )


def test_next_event_join(spark, either_way):
    rng = Random(2)
    impressions = [(n, rng.choice("aaab"), rng.randrange(300)) for n in range(200)]
    impressions.append((200, "c", 0))
    events = [(n, rng.choice("aabd"), rng.randrange(0, 300, 5)) for n in range(90)]

    def find_next_event(key: str, start: int) -> int | None:
        candidates = [
            (ts, n)
            for n, event_key, ts in events
            if event_key == key and start <= ts <= start + 7
        ]
        return min(candidates, default=(None, None))[1]

    impressions_df, events_df = (
        create_small_df(spark, rows, "n int, key string, at int").select(
            col("n").alias(name), "key", timestamp_seconds("at").alias(f"{name}_at")
        )
        for name, rows in (("row", impressions), ("event", events))
    )
    tolerance = timedelta(seconds=7)
    joined = join_next_event(
        impressions_df, events_df, ["key"], "row_at", ["event_at", "event"], tolerance
    )
    assert rows_of(joined["row", "event"]) == [
        (n, find_next_event(key, ts)) for n, key, ts in impressions
    ]


def test_connected_components_on_chain_star_and_random_edges(spark, either_way):
    rng = Random(3)
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(-1, -n) for n in range(2, 200)]
        + [(900, 900)]
    )
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    labels = connected_components(
        create_small_df(spark, edges * 2, "source long, target long")
    )
    components = labels.groupBy("root").agg(sort_array(collect_list("node"))).collect()
    assert sorted(row[1] for row in components) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_splits_depend_on_seed_but_not_partitioning_or_id_width(spark):
    rows = [(n % 50, n // 50, 1.0) for n in range(1000)] * 2
    bigint_ratings = make_ratings_df(spark, rows)
    int_ratings = make_ratings_df(spark, rows[::-1], "int").repartition(7)
    splits = list(map(rows_of, tuning_split(bigint_ratings)))
    assert splits == list(map(rows_of, tuning_split(int_ratings)))
    labeled_rows = rows_of(with_tuning_split_label(bigint_ratings))
    for split_name, split in zip(TuningSplit._fields, splits):
        assert split == [row[:-1] for row in labeled_rows if row[-1] == split_name]
    assert sorted(row for split in splits for row in split) == sorted(rows)
    assert sum(len(set(split)) for split in splits) == 1000
    assert rows_of(random_split(bigint_ratings, seed=1).test) != splits[2]


def test_leave_last_out_keeps_single_rating_users_in_train(spark, either_way):
    rows = [(5, "a"), (9, "a"), (7, "a"), (8, "b")]
    df = create_small_df(spark, rows, "line_id long, user_id string")
    train, test = leave_last_out(df)
    assert (rows_of(train), rows_of(test)) == (
        [(5, "a"), (7, "a"), (8, "b")],
        [(9, "a")],
    )


@pytest.mark.parametrize("rank", [1, 20, 21, 50, 200])
def test_dot_sums_from_left_to_right(spark, rank):
    left, right = np.random.default_rng(rank).normal(size=(2, rank))
    rows = [(list(left), list(right)), (None, list(right))]
    df = create_small_df(spark, rows, "a array<double>, b array<double>").repartition(1)
    assert rows_of(df.select(dot("a", "b", rank))) == [
        (None,),
        (np.cumsum(left * right)[-1],),
    ]
