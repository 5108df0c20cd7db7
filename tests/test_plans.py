"""Cluster scalability tests: skew handling, efficient query plans and shared scratch storage."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kithgraph import Network, settings
from kithgraph.operators.edges import to_bidirectional_edges, select_users
from kithgraph.operators.list_index import ListIndex
from kithgraph.operators.shared import (
    reciprocal_pairs,
    shared_friend_counts,
    top_shared_pairs,
)
from kithgraph.plans.hot_keys import HotKeys, tiled_join
from kithgraph.plans.ledger import ChangeLogTable
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize, scratch_path, scratch_scope, stage
from kithgraph.queries import ages, friends, steps
from kithgraph.queries.inputs import Inputs
from tests.builders import rows, session_settings, table


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE to simulate a join between two large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf | {settings.HOT_KEY_ROWS.key: "2000"}):
        yield


def test_salted_join_balances_skewed_key_across_partitions(spark, plain_shuffles):
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).cast("int")
    )
    lookup_df = spark.range(90_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("doubled")
    )
    joined_df = (
        HotKeys.find(skewed_df, "key")
        .join(skewed_df, lookup_df, "key")
        .filter(F.col("doubled") == 2 * F.col("key"))
    )
    partition_sizes = [
        count
        for (count,) in rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 1.5 * 90_000 / 8


def test_salt_factor_is_sized_per_key_with_thousands_of_hot_keys(spark):
    skewed_df = spark.range(40_000).withColumn(
        "key", F.when(F.col("id") < 30_000, F.col("id") % 3_000).otherwise(-1)
    )
    with session_settings(spark, {settings.HOT_KEY_ROWS.key: "10"}):
        hot_keys = HotKeys.find(skewed_df, "key")
    salt_factors = dict(
        rows(hot_keys.with_ways(spark.range(-2, 3_000).toDF("key"), ["key"]))
    )
    assert salt_factors == {-2: 1, -1: 32} | dict.fromkeys(range(3_000), 4)


def test_tiled_self_join_balances_hot_key_across_partitions(spark, plain_shuffles):
    skewed_df = spark.range(20_000).withColumns(
        {"key": F.col("id") * 0, "listers": F.col("id") * 0 + 20_000}
    )
    pairs_df = tiled_join(
        skewed_df,
        skewed_df.filter("id % 100 = 0").withColumnRenamed("id", "other"),
        ["key"],
        "listers",
    )
    partition_sizes = [
        count
        for (count,) in rows(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 20_000 * 200
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_change_log_table_merges_many_appends(spark):
    change_log = ChangeLogTable(
        stage(spark.range(3).withColumn("n", F.lit(100).cast("bigint"))),
        ["id"],
        F.sum("n").alias("n"),
    )
    for _ in range(18):
        change_log.append(
            stage(spark.range(1, 3, numPartitions=1).withColumn("n", F.col("id")))
        )
    assert rows(change_log.current()) == [(0, 100), (1, 118), (2, 136)]
    assert rows(change_log.lookup(spark.range(2, 4), 2)) == [(2, 136)]


def test_index_lookup_prunes_buckets(spark, monkeypatch):
    index = ListIndex.build(
        spark.range(1_000).select("id", F.col("id") + 1).toDF("user_id", "friend_id")
    )
    with session_settings(spark, {settings.BUCKET_ROWS.key: "20"}):
        get_index_for_users = index.for_lookups()
    monkeypatch.setattr(ListIndex, "restricted", lambda pruned_index, *_: pruned_index)
    users_df = spark.range(3).toDF("user_id")
    edges_df = get_index_for_users(users_df, 3).expand(users_df)
    assert (
        rows(edges_df) == [(0, 1), (1, 2), (2, 3)] and len(edges_df.inputFiles()) <= 3
    )


def test_sorted_queries_return_ordered_rows(spark, small_data_dir):
    popularity_keys = [
        (-count, user)
        for user, count in steps.users_by_popularity(spark, small_data_dir).collect()
    ]
    friendships_df = steps.friendships_in_report_order(spark, small_data_dir)
    lines = [f"{row.user_a}, {row.user_b}" for row in friendships_df.collect()]
    assert popularity_keys == sorted(popularity_keys) and lines == sorted(lines)


def test_hub_adjacency_list_is_split_into_blocks_across_partitions(
    spark, plain_shuffles
):
    star_graph_df = spark.range(1, 20_001).select(
        F.lit(0).cast("bigint").alias("user_a"), F.col("id").alias("user_b")
    )
    blocks_df = reciprocal_pairs(Network(to_bidirectional_edges(star_graph_df)))
    max_block_size = F.max(F.greatest(F.size("friends_a"), F.size("friends_b"))).alias(
        "longest"
    )
    partition_stats = (
        blocks_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("parts"), max_block_size)
        .collect()
    )
    assert sum(stats.parts for stats in partition_stats) == 20_000
    assert (
        max(stats.longest for stats in partition_stats)
        <= 1.25 * settings.LIST_BLOCK_SIZE.default
    )
    assert max(stats.parts for stats in partition_stats) < 20_000 / 3


def test_pair_lookup_of_hub_and_unknown_users_is_balanced_across_partitions(
    spark, plain_shuffles
):
    def pair_with_hub(users_df):
        return users_df.select(F.lit(0).cast("bigint"), "id")

    index = ListIndex.build(
        pair_with_hub(spark.range(1, 20_001)).toDF("user_id", "friend_id")
    )
    blocks_df = index.lookup_pair_lists(
        pair_with_hub(spark.range(50_000, 70_000)).toDF("user_a", "user_b")
    )
    partition_sizes_df = blocks_df.groupBy(F.spark_partition_id()).agg(
        F.count("friends_a").alias("parts")
    )
    assert max(count for (count,) in rows(partition_sizes_df, "parts")) < 20_000 / 3


def test_sliced_groups_match_unsliced_window_results(spark, everything_is_hot):
    values_by_key = {
        "long": [n if n in (20, 21, 150) else None for n in range(200)],
        None: [1] * 30,
        "short": [None, 4, None],
    }
    df = table(
        spark,
        "key string, n int, value int",
        [(k, n, v) for k in values_by_key for n, v in enumerate(values_by_key[k])],
    )
    value_col = F.col("value")
    groups = OrderedGroups.of(df, ["key"], ["n"], HotKeys.find(df, "key"))
    windowed = (
        groups.previous("before", value_col)
        .following("after", value_col)
        .running_total("total", F.zeroifnull(value_col))
    )

    def first_non_null(values):
        return next((v for v in values if v is not None), None)

    assert set(rows(windowed.rows, "key", "n", "before", "after", "total")) == {
        (
            key,
            n,
            first_non_null(reversed(group[:n])),
            first_non_null(group[n + 1 :]),
            total,
        )
        for key, group in values_by_key.items()
        for n, total in enumerate(accumulate(v or 0 for v in group))
    }
    assert dict(rows(groups.collect("all", value_col))) == values_by_key


def test_top_pairs_avoid_global_sort(spark, small_data_dir):
    plan = get_query_plan(
        top_shared_pairs(shared_friend_counts(Inputs(spark, small_data_dir).network))
    )
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_lists_are_intersected_once_inside_the_jvm(spark, small_data_dir):
    plan = get_query_plan(friends.shared_friends(spark, small_data_dir))
    assert plan.count("array_intersect") == 1
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_top_k_per_user_applies_limit_before_shuffle(spark, small_data_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_query_plan(friends.closest_friends(spark, small_data_dir)),
    )


def test_friend_age_ranking_avoids_single_partition_shuffle(spark, small_data_dir):
    assert "SinglePartition" not in get_query_plan(
        ages.friend_age_ranking(spark, small_data_dir)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data_dir):
    pruned_plan = get_query_plan(ages.age_mixing(spark, small_data_dir))
    assert (
        "ReadSchema: struct<row_no:bigint,user_id:bigint,birth_date:date>"
        in pruned_plan
    )
    filtered_plan = get_query_plan(
        select_users(Inputs(spark, small_data_dir).friend_edges, [1, 2])
    )
    assert "PushedFilters: [In(user_id, [1,2])]" in filtered_plan


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="on-a-cluster", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
