"""Friend recommendations from a link prediction model trained on recently added friends.

Closeness is the sum of inverse degree over all common friends of two users, with no degree cutoff.
All pairs with an ordinary (non-celebrity) common friend are scored. A celebrity has too many friends (fans)
to enumerate every pair, so each fan is paired only with candidates who could reach their top k.
The results match exhaustive scoring. For training, fan pairs are sampled and weighted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.dates import period_number
from kithgraph.maintenance.changes import friend_adds
from kithgraph.models.desks import generate_bucketed_candidates, assign_buckets
from kithgraph.models.fans import sample_fan_pairs, fan_matches
from kithgraph.models.features import (
    age_similarity,
    encode_profile_attributes,
    attribute_match,
)
from kithgraph.models.training import fit_classifier, with_probability
from kithgraph.operators.edges import LISTING, PAIR, drop_self_loops, listed_others
from kithgraph.operators.network import Network
from kithgraph.operators.suggestions import (
    common_celebrities,
    is_celebrity,
    pair_by_intermediary,
    join_intermediaries,
    with_celebrities,
)
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ordered import OrderedGroups, join_first_n_per_group
from kithgraph.plans.ranking import top_per_group
from kithgraph.plans.scratch import Staged, materialize, stage
from kithgraph.plans.union import union_all

SUGGESTION_FEATURES = ("log_closeness", "log_shared", "same_city", "age_likeness")


def train_recommender(
    network: Network,
    profiles: DataFrame,
    recent_fraction: float = 0.1,
    target_listings: int = 50_000,
    fan_draws: int = 16,
) -> PipelineModel:
    """Split the edges by time and train a classifier to predict recent listings from the earlier network.

    The recent split is the fewest trailing days covering ``recent_fraction`` of all listings, or ``target_listings``
    if that is fewer. ``fan_draws`` limits negative sampling among a celebrity's fans; see `training_examples`.
    """
    is_recent = _in_last_days(network.edges, recent_fraction, target_listings)
    past = Network(network.edges.filter(~is_recent))
    recent = materialize(listed_others(network.edges.filter(is_recent)))

    label, pairs = F.col("label"), F.col("pairs")
    examples = stage(
        training_examples(past, profiles, recent, fan_draws),
        mean=F.avg(F.when(~label, pairs)),
    )
    # Negative pairs grow quadratically with a celebrity's degree. Rescale them uniformly so the positives don't
    # fall below the optimizer's tolerance. As a result, scores rank candidates but are not calibrated probabilities.
    weight = F.when(label, pairs).otherwise(pairs / (examples.metrics["mean"] or 1.0))
    return fit_classifier(
        examples.rows.withColumn("weight", weight),
        SUGGESTION_FEATURES,
        rising=True,
        weight="weight",
    )


def recommend_friends(
    model: PipelineModel,
    network: Network,
    profiles: DataFrame,
    k: int = 10,
    min_list_size: int = 3,
) -> DataFrame:
    """Return up to ``k`` candidates, ranked by ``score``, for each user who lists at least ``min_list_size`` others.

    Users with no candidates fall back to the most popular users they don't already list, with score 0.
    """
    scored = with_probability(
        model, candidate_features(network, profiles, k, min_list_size, model), "score"
    )
    top_k = top_per_group(
        scored.select("desk", *PAIR, "score"),
        ["desk", "user_a"],
        [F.desc("score"), "user_b"],
        k,
    )
    suggestions = materialize(
        _best(top_k.withColumnsRenamed(dict(zip(PAIR, LISTING))), k)
    )

    users = network.degrees.filter(F.col("lists_count") >= min_list_size).select(
        "user_id", "lists_count"
    )
    unmatched_users = users.join(
        suggestions.filter(F.col("position") == 1), "user_id", "left_anti"
    )
    popularity = network.degrees.select("user_id", -F.col("listed_by_count")).toDF(
        "friend_id", "fewer"
    )
    most_popular = (
        OrderedGroups.whole(popularity, ["fewer", "friend_id"]).numbered("seat").rows
    )
    popular_candidates = join_first_n_per_group(
        unmatched_users, most_popular, [], F.col("lists_count") + k + 1
    )
    fallbacks = popular_candidates.join(network.listings, LISTING, "left_anti")
    return suggestions.unionByName(
        _best(drop_self_loops(fallbacks).withColumn("score", F.lit(0.0)), k)
    )


def with_added_later(suggestions: DataFrame, friend_changes: DataFrame) -> DataFrame:
    """Add an ``added_later`` flag for suggestions that appear as adds in the change log, which is not a model input."""
    adds = (
        friend_adds(friend_changes)
        .select(LISTING)
        .distinct()
        .toDF("user_id", "candidate_id")
    )
    flagged = suggestions.join(
        adds.withColumn("added_later", F.lit(True)), adds.columns, "left"
    )
    return flagged.select(
        *suggestions.columns, F.col("added_later").isNotNull().alias("added_later")
    )


def _in_last_days(edges: DataFrame, fraction: float, target_count: int) -> Column:
    """Build a predicate for the trailing days covering ``fraction`` of the edges, or ``target_count`` if fewer.

    The unpartitioned windows process only one row per day.
    """
    day = period_number("added_at", timedelta(days=1))
    threshold = F.least(
        fraction * F.sum("count").over(Window.partitionBy()), F.lit(target_count)
    )
    running_count = F.sum("count").over(Window.orderBy(F.desc("day")))
    daily_counts = (
        edges.groupBy(day.alias("day"))
        .count()
        .dropna()
        .withColumn("enough", running_count >= threshold)
    )
    cutoff_day = daily_counts.filter("enough").agg(F.max("day")).first()[0]
    return (day >= F.lit(cutoff_day)).eqNullSafe(True)


def candidate_features(
    network: Network,
    profiles: DataFrame,
    k: int = 10,
    min_list_size: int = 3,
    model: PipelineModel | None = None,
) -> DataFrame:
    """Return `SUGGESTION_FEATURES` and the bucket (``desk``) for each ``user_a`` and unlisted candidate ``user_b``.

    For each user who lists at least ``min_list_size`` others, the candidates include the top ``k`` unlisted users with
    a common friend, under ``model`` if given, or else under any model from `train_recommender`. Pairs are unique.
    """

    def score_pairs(fan_pairs: DataFrame) -> DataFrame:
        features = _with_fan_only_evidence(fan_pairs).select(
            *fan_pairs.columns, *_feature_columns()
        )
        return with_probability(model, features, "score")

    # Over-fetch so that k matches remain after excluding the user and everyone they already list.
    limit = F.when(
        F.col("lists_count") >= min_list_size, F.col("lists_count") + k + 1
    ).otherwise(0)
    users = _user_features(network, profiles).join(
        network.degrees.select("user_id", limit.alias("need")), "user_id"
    )
    bucketed = assign_buckets(network, users, fans=F.count_if(_is_fan()))
    matches = []
    attr_cols = ["celebrities", "fan_counts", "city", "born"]
    user_attrs = bucketed.rows.drop("load").withColumn("traits", F.struct(*attr_cols))
    attr_lookup = stage(
        user_attrs.select("traits")
        .distinct()
        .withColumn("kind", F.monotonically_increasing_id())
    )
    users = materialize(
        join_counted(user_attrs, attr_lookup.rows, attr_lookup.count, "traits").drop(
            "traits"
        )
    )
    if bucketed.metrics["fans"]:
        matches = fan_matches(
            stage(users.filter(_is_fan())), score_pairs if model else None
        )

    by_pair = generate_bucketed_candidates(network, bucketed, users, matches).groupBy(
        "desk", *PAIR
    )
    pairs = by_pair.agg(
        *_ordinary_evidence(),
        *[F.max(name).alias(name) for name in ("kind_a", "kind_b", "barred")],
    )
    pairs = pairs.filter(~F.col("barred"))
    for suffix in ("_a", "_b"):
        side_attrs = attr_lookup.rows.select("kind", "traits.*").toDF(
            *[name + suffix for name in ("kind", *attr_cols)]
        )
        pairs = join_counted(pairs, side_attrs, attr_lookup.count, "kind" + suffix)
    unlisted = pairs.filter(~F.array_contains("celebrities_a", F.col("user_b")))
    return unlisted.withColumns(_fan_evidence()).select(
        "desk", *PAIR, *_feature_columns()
    )


def training_examples(
    past: Network, profiles: DataFrame, recent: DataFrame, fan_draws: int
) -> DataFrame:
    """Return `SUGGESTION_FEATURES` for users with ``recent`` listings, paired with their unlisted friends of friends.

    ``label`` is true for recent listings, and ``pairs`` is the number of pairs a row represents. Positives and pairs
    with an ordinary common friend each get their own row. The rest are sampled, with at most ``2 * fan_draws``
    rows for each user with recent listings and each of their celebrities.
    """
    users = stage(_user_features(past, profiles), fans=F.count_if(_is_fan()))
    query_users = stage(recent.select("user_id").distinct())

    def filter_to_query_users(df: DataFrame) -> DataFrame:
        return join_counted(
            df, query_users.rows, query_users.count, "user_id", "left_semi"
        )

    intermediary_edges = join_intermediaries(
        past, users.rows, past.friend_counts.filter(~is_celebrity(past))
    )
    excluded = filter_to_query_users(past.listings).union(
        query_users.rows.select("user_id", "user_id")
    )
    flagged = union_all(
        recent.withColumn("added", F.lit(True)),
        excluded.withColumn("barred", F.lit(True)),
    )
    flagged = past.hubs.attach_to_pair(
        flagged.withColumnsRenamed(dict(zip(LISTING, PAIR))), users.rows
    )
    pairs = union_all(
        pair_by_intermediary(
            filter_to_query_users(intermediary_edges), intermediary_edges
        ),
        flagged,
    )
    exact = _aggregate_pair_evidence(
        pairs,
        (F.count("added") > 0).alias("label"),
        (F.count("barred") > 0).alias("barred"),
    )
    exact = materialize(
        exact.filter(F.col("ordinary_count") + F.col("celebrity_count") > 0)
    )
    examples = exact.filter(~F.col("barred")).select(
        *_feature_columns(), "label", F.lit(1.0).alias("pairs")
    )
    if not users.metrics["fans"]:
        return examples
    fans = users.rows.filter(_is_fan()).join(
        query_users.rows.withColumn("asks", F.lit(True)), "user_id", "left"
    )
    sampled = _with_fan_only_evidence(
        sample_fan_pairs(fans, fan_draws).join(exact, PAIR, "left_anti")
    )
    return examples.unionByName(
        sampled.select(*_feature_columns(), F.lit(False).alias("label"), "pairs")
    )


def _user_features(network: Network, profiles: DataFrame) -> DataFrame:
    attributes = encode_profile_attributes(profiles).drop("state")
    return (
        with_celebrities(network)
        .drop("friend_count")
        .join(attributes, "user_id", "left")
    )


def _with_fan_only_evidence(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"ordinary_weight": F.lit(0), "ordinary_count": F.lit(0), **_fan_evidence()}
    )


def _is_fan() -> Column:
    return F.size("celebrities") > 0


def _aggregate_pair_evidence(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the common-friend and profile features to one row per pair."""
    fan_aggs = [F.max(value).alias(name) for name, value in _fan_evidence().items()]
    return pairs.groupBy(PAIR).agg(*_ordinary_evidence(), *fan_aggs, *extra_aggs)


def _ordinary_evidence() -> list[Column]:
    """Return weight and count aggregates for ordinary common friends. ``friend_count`` is null on all other rows."""
    weight = F.zeroifnull(F.sum(_common_friend_weight(F.col("friend_count"))))
    return [
        weight.alias("ordinary_weight"),
        F.count("friend_count").alias("ordinary_count"),
    ]


def _fan_evidence() -> dict[str, Column]:
    """Return the pair features derived from common celebrities and profile attributes."""

    def add_weight(total: Column, celebrity: Column) -> Column:
        return total + _common_friend_weight(
            F.element_at(
                "fan_counts_a", F.array_position("celebrities_a", celebrity).cast("int")
            )
        )

    return {
        "celebrity_weight": F.aggregate(
            common_celebrities(), F.lit(0).cast("bigint"), add_weight
        ),
        "celebrity_count": F.size(common_celebrities()),
        "same_city": attribute_match("city"),
        "age_likeness": age_similarity(),
    }


def _feature_columns() -> list[Column]:
    return [
        F.log((F.col("ordinary_weight") + F.col("celebrity_weight")) / 1e9).alias(
            "log_closeness"
        ),
        F.log(F.col("ordinary_count") + F.col("celebrity_count")).alias("log_shared"),
        F.col("same_city"),
        F.col("age_likeness"),
    ]


def _common_friend_weight(friend_count: Column) -> Column:
    """Return inverse degree as an integer scaled by 1e9, so sums are order-independent and ties are stable."""
    return F.ceil(1e9 / friend_count)


def _best(candidates: DataFrame, k: int) -> DataFrame:
    renamed = candidates.select(
        "user_id", F.col("friend_id").alias("candidate_id"), "score"
    )
    top_k = top_per_group(renamed, ["user_id"], [F.desc("score"), "candidate_id"], k)
    return top_k.select("user_id", "position", "candidate_id", "score")
