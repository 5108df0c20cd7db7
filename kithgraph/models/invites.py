"""Predicts which pair lookup requests lead to a friend invitation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.models.features import (
    age_similarity,
    encode_profile_attributes,
    attribute_match,
)
from kithgraph.models.training import fit_classifier, with_probability
from kithgraph.operators.edges import PAIR, find_hot_users
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize


def invite_features(
    network: Network, profiles: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return ``request_id``, ``invited`` and non-null features for each distinct request, excluding self-lookups."""
    valid_requests = (
        requests.filter(F.col("user_a") != F.col("user_b"))
        .select("request_id", "invited", *PAIR)
        .distinct()
    )
    hot_users = find_hot_users(requests, PAIR)
    users = materialize(
        network.degrees.join(
            encode_profile_attributes(profiles), "user_id", "full_outer"
        )
    )
    listing_flags = network.listings.withColumn("listed", F.lit(1))
    pairs = (
        network.listing_index.overlap(valid_requests.select(PAIR).distinct(), hot_users)
        .counts()
        .join(listing_flags.toDF("user_a", "user_b", "a_lists_b"), PAIR, "left")
        .join(listing_flags.toDF("user_b", "user_a", "b_lists_a"), PAIR, "left")
    )
    shared_count = F.col("shared_count")
    features = {
        "shares_any": shared_count > 0,
        "shared_amount": F.log1p(shared_count),
        "shared_share": F.try_divide(shared_count, F.least("size_a", "size_b")),
        "a_lists_b": F.col("a_lists_b"),
        "b_lists_a": F.col("b_lists_a"),
        "activity_a": F.log1p("lists_count_a"),
        "activity_b": F.log1p("lists_count_b"),
        "popularity_b": F.log1p("listed_by_count_b"),
        "same_state": attribute_match("state"),
        "same_city": attribute_match("city"),
        "age_likeness": age_similarity(),
    }
    feature_cols = [
        F.zeroifnull(value.cast("double")).alias(name)
        for name, value in features.items()
    ]
    pair_features = hot_users.attach_to_pair(pairs, users, "left").select(
        *PAIR, *feature_cols
    )
    return hot_users.join_on_pair(valid_requests, pair_features, PAIR).drop(*PAIR)


def predict_invites(
    network: Network,
    profiles: DataFrame,
    requests: DataFrame,
    held_out: Column,
    model_path: str,
) -> DataFrame:
    """Train on the labelled requests that are not ``held_out``, and predict a ``probability`` for all other requests.

    The model is saved as an MLlib pipeline that takes the columns of `invite_features`.
    """
    request_features = materialize(invite_features(network, profiles, requests))
    feature_cols = request_features.drop("request_id", "invited").columns
    is_training = F.col("invited").isNotNull() & ~held_out
    model = fit_classifier(
        request_features.filter(is_training).withColumnRenamed("invited", "label"),
        feature_cols,
    )
    model.save(model_path)
    return with_probability(
        model, request_features.filter(~is_training), "probability"
    ).drop(*feature_cols)
