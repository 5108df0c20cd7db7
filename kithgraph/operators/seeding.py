"""Select seed users to maximize an announcement's reach, using greedy maximum coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kithgraph.operators.edges import LISTING
from kithgraph.operators.network import Network
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ranking import sort_descending
from kithgraph.plans.scratch import stage

_SEED_SCHEMA = "position int, user_id bigint, new_count bigint, total_reached bigint"


def select_seed_users(
    network: Network, k: int = 50, contenders: int = 1_000
) -> DataFrame:
    """Greedily select up to ``k`` users by marginal gain, the number of unreached users in their audience.

    A user's audience is the users who list them. Ties are broken by smaller id. The result matches exact greedy
    selection, but most steps avoid a full scan: marginal gains never increase, so only the top ``contenders``
    candidates are re-evaluated for as long as the best of them outranks every other user's last computed gain.
    """
    seeds: list[tuple[int, int, int, int]] = []
    edges = network.links.select(LISTING)
    reached_count = 0
    while len(seeds) < k:
        reached = (
            edges.filter(F.col("friend_id").isin([seed[1] for seed in seeds]))
            .select("user_id")
            .distinct()
        )
        unreached = join_counted(edges, reached, reached_count, "user_id", "left_anti")
        top_users = sort_descending(
            unreached.groupBy("friend_id").count(), "count", ["friend_id"]
        ).take(contenders + 1)
        if not top_users:
            break
        cutoff = (
            (-top_users[-1]["count"], top_users[-1].friend_id)
            if len(top_users) > contenders
            else (0, 0)
        )

        candidate_edges = unreached.filter(
            F.col("friend_id").isin([row.friend_id for row in top_users[:contenders]])
        )
        per_user = candidate_edges.groupBy("user_id").agg(
            F.sort_array(F.collect_list("friend_id")).alias("listed")
        )
        audiences = stage(per_user.groupBy("listed").count())
        while len(seeds) < k:
            best = _best_marginal_gain(audiences.rows, [seed[1] for seed in seeds])
            if best is None or (-best.gain, best.user_id) > cutoff:
                break
            reached_count += best.gain
            seeds.append((len(seeds) + 1, best.user_id, best.gain, reached_count))
        audiences.release()

    seeds_df = join_counted(
        network.degrees,
        network.spark.createDataFrame(seeds, _SEED_SCHEMA),
        len(seeds),
        "user_id",
    )
    audience_count = F.col("listed_by_count").alias("audience_count")
    return seeds_df.select(
        "position", "user_id", audience_count, "new_count", "total_reached"
    )


def _best_marginal_gain(audiences: DataFrame, seed_ids: list[int]) -> Row | None:
    """Return the candidate with the highest marginal gain, given the user ``count`` per ``listed`` candidate set."""
    unreached = audiences.filter(
        ~F.exists("listed", lambda user_id: user_id.isin(seed_ids))
    )
    gains = (
        unreached.withColumn("user_id", F.explode("listed"))
        .groupBy("user_id")
        .agg(F.sum("count").alias("gain"))
    )
    return sort_descending(gains, "gain", ["user_id"]).first()
