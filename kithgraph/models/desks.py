"""Co-locates each user's candidates in one bucket (``desk``), where pairs are generated, scored and ranked.

Pairs far outnumber friendships, so they are never shuffled. Instead, each common friend's adjacency list is sent
once to every bucket that contains one of its members. Users are bucketed by their highest-degree non-celebrity
friend, which minimizes replication of the longest lists. A user with too many candidates for one bucket is split
across several, with each candidate assigned to exactly one. Users are shuffled as an id and a numeric ``kind``
instead of their full attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.operators.network import Network
from kithgraph.operators.suggestions import is_celebrity
from kithgraph.plans.scratch import Staged, stage
from kithgraph.plans.sizing import repartition_by_load
from kithgraph.plans.union import union_all
from kithgraph.settings import TASK_ROWS

_NUM_BUCKETS = 1 << 22
_BUCKETS_PER_TASK = 4


def assign_buckets(network: Network, users: DataFrame, **metrics: Column) -> Staged:
    """Assign a first bucket (``desk``) and a bucket count (``desks``) to ``users`` who need candidates (``need`` > 0)."""
    rows_per_bucket = TASK_ROWS.get(network.spark) / _BUCKETS_PER_TASK
    load = F.col("load")
    needs_candidates = F.col("need") > 0
    edges = network.hubs.attach(
        network.friends,
        network.friend_counts.filter(~is_celebrity(network)),
        "friend_id",
    )
    anchor_key = F.max(F.col("friend_count") * _NUM_BUCKETS + _bucket_id("friend_id"))
    two_hop_stats = edges.groupBy("user_id").agg(
        anchor_key.alias("anchor"), F.sum("friend_count").alias("load")
    )
    users_with_load = users.join(two_hop_stats, "user_id", "left").withColumns(
        {
            "anchor": F.coalesce("anchor", "user_id"),
            "load": F.when(needs_candidates, F.zeroifnull(load) + F.col("need")),
        }
    )
    num_salts = F.ceil(F.sum(load).over(Window.partitionBy("anchor")) / rows_per_bucket)
    bucket = F.when(
        needs_candidates, _bucket_id("anchor", F.pmod(F.xxhash64("user_id"), num_salts))
    )
    bucketed = users_with_load.withColumns(
        {"desk": bucket, "desks": F.ceil(load / rows_per_bucket).cast("int")}
    ).drop("anchor")
    return stage(
        bucketed,
        load=F.zeroifnull(F.sum(load)),
        spread=F.count_if(F.col("desks") > 1),
        **metrics,
    )


def generate_bucketed_candidates(
    network: Network, bucketed: Staged, users: DataFrame, matches: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per occurrence of candidate ``user_b`` for ``user_a``, with their kinds, partitioned by ``desk``.

    ``users`` holds the ``bucketed`` users with their ``kind``. A pair occurs once per non-celebrity common friend,
    with that friend's ``friend_count``, and once per entry in ``matches``, which map users to extra candidates
    (``guests``). Except for celebrity friends, anyone ``user_a`` already lists is either absent or flagged as
    excluded (``barred``) in at least one row.
    """
    candidates = F.col("guests")
    bucket = F.col("desk")
    position = F.col("seat")
    user_struct = F.struct("user_id", "kind", bucket, "desks")
    candidate_arrays = [
        candidates["user_id"].alias("ids"),
        candidates["kind"].alias("kinds"),
    ]
    edges = network.hubs.join(network.friends, users, "user_id")
    edges = edges.filter(~F.array_contains("celebrities", F.col("friend_id")))
    by_friend = repartition_by_load(
        edges, 2 * network.friendship_count, "friend_id"
    ).groupBy("friend_id")
    adjacency = by_friend.agg(
        F.collect_list(user_struct).alias("guests"), F.count("*").alias("friend_count")
    )
    # Every member of the list already lists the common friend, so append that friend and flag them for exclusion.
    exclusion_cols = {
        "ids": F.array_append("ids", F.col("friend_id")),
        "bars_last": F.lit(True),
    }
    adjacency = (
        adjacency.select("*", *candidate_arrays)
        .withColumns(exclusion_cols)
        .drop("friend_id")
    )

    per_bucket = adjacency.withColumn(
        "homes",
        F.transform(candidates, lambda user: F.when(user["desks"] == 1, user["desk"])),
    )
    per_bucket = (
        per_bucket.drop("guests")
        .withColumn("desk", F.explode(F.array_distinct("homes")))
        .dropna(subset="desk")
    )
    query_indices = F.filter(
        F.sequence(F.lit(0), F.size("homes") - 1),
        lambda index: F.get("homes", index) == bucket,
    )
    per_bucket = per_bucket.withColumn("askers", query_indices).drop("homes")

    one_way_links = network.hubs.join(
        network.links.filter(~F.col("returned")), users, "user_id"
    )
    per_user = [
        one_way_links.select(
            user_struct.alias("asker"),
            F.array("friend_id").alias("ids"),
            F.lit(True).alias("bars_last"),
        )
    ]
    per_user += [
        match_df.select(user_struct.alias("asker"), *candidate_arrays)
        for match_df in matches
    ]
    multi_bucket = adjacency.withColumn(
        "asker", F.explode(F.filter(candidates, lambda user: user["desks"] > 1))
    ).drop("guests")
    per_user.append(
        multi_bucket if bucketed.metrics["spread"] else multi_bucket.limit(0)
    )

    candidate_lists = repartition_by_load(
        union_all(per_bucket, _route_candidates(union_all(*per_user))),
        bucketed.metrics["load"],
        "desk",
    )
    pairs = candidate_lists.withColumn("place", F.explode("askers")).select(
        "*", F.posexplode("ids").alias("seat", "user_b")
    )
    return pairs.select(
        bucket,
        F.get("ids", F.col("place")).alias("user_a"),
        "user_b",
        F.get("kinds", F.col("place")).alias("kind_a"),
        F.get("kinds", position).alias("kind_b"),
        "friend_count",
        (F.col("bars_last") & (position == F.size("ids") - 1))
        .eqNullSafe(True)
        .alias("barred"),
    ).filter(F.col("user_a") != F.col("user_b"))


def _route_candidates(candidate_lists: DataFrame) -> DataFrame:
    """Bucket each candidate list and prepend its query user, emitting one row per candidate for multi-bucket users."""
    query_user = F.col("asker")
    position = F.col("seat")
    positions = F.when(query_user["desks"] > 1, F.sequence(F.lit(1), F.size("ids")))
    ids, kinds = (
        F.coalesce(F.slice(name, position, 1), name, F.array())
        for name in ("ids", "kinds")
    )
    exploded = candidate_lists.filter(query_user["desk"].isNotNull()).withColumn(
        "seat", F.explode_outer(positions)
    )
    return exploded.select(
        (
            query_user["desk"]
            + F.pmod(F.xxhash64(F.get(ids, 0)), query_user["desks"]).cast("int")
        ).alias("desk"),
        F.array(F.lit(0)).alias("askers"),
        F.array_prepend(ids, query_user["user_id"]).alias("ids"),
        F.array_prepend(kinds, query_user["kind"]).alias("kinds"),
        "friend_count",
        (F.col("bars_last") & (position.isNull() | (position == F.size("ids")))).alias(
            "bars_last"
        ),
    )


def _bucket_id(*key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(_NUM_BUCKETS)).cast("int")
