"""Impute missing profile fields by predicting a user's age and home state from their friends.

``held_out`` is a predicate on ``user_id`` that selects the holdout set. Those users' true values are masked
up front, including in their friends' features, so their predictions evaluate the model without label leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.models.training import fit_classifier, fit_regressor, with_probability
from kithgraph.operators.demographics import age_histograms, median_age
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import project_profiles, with_age
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ranking import sort_descending
from kithgraph.plans.scratch import Staged, materialize, stage

AGE_FEATURES = ("median_offset", "mean_offset", "offset_if_few", "offset_if_scattered")
STATE_FEATURES = ("vote_share", "log_votes", "log_friends", "log_residents")


def predict_ages(
    network: Network,
    profiles: DataFrame,
    as_of: date,
    held_out: Column,
    model_path: str,
) -> DataFrame:
    """Return ``predicted_age`` and the true ``age`` for each user who is held out or has no birth date.

    The model predicts an offset from the global median age, based on the ages of a user's friends,
    their count and their dispersion. The saved pipeline includes that baseline age.
    Known ages are not filtered for outliers, as the loss is robust to placeholders and typos.
    """
    users = materialize(project_profiles(with_age(profiles, as_of), ["age"]))
    is_training = F.col("age").isNotNull() & ~held_out
    baseline = float(users.filter(~held_out).agg(F.median("age")).first()[0] or 0)

    median = median_age() - baseline
    mean = F.max("age_sum") / F.sum("friends") - baseline
    count = F.sum("friends")
    mean_abs_dev = (
        F.sum(
            F.col("friends")
            * F.abs(F.col("age") - F.col("age_sum") / F.col("known_count"))
        )
        / count
    )
    histograms = age_histograms(
        network.hubs.attach(network.friends, users.filter(is_training), "friend_id")
    )
    friend_stats = histograms.groupBy("user_id").agg(
        median.alias("median_offset"),
        mean.alias("mean_offset"),
        (median / count).alias("offset_if_few"),
        (median * F.log1p(mean_abs_dev)).alias("offset_if_scattered"),
    )
    features = materialize(
        users.join(friend_stats, "user_id", "left").fillna(0.0, list(AGE_FEATURES))
    )

    model = fit_regressor(
        features.filter(is_training).withColumn("label", F.col("age") - baseline),
        AGE_FEATURES,
    )
    model.stages.append(
        SQLTransformer(
            statement=f"SELECT *, prediction + {baseline}D AS predicted_age FROM __THIS__"
        )
    )
    model.save(model_path)
    return model.transform(features.filter(held_out | F.col("age").isNull())).select(
        "user_id", "age", "predicted_age"
    )


def predict_home_states(
    network: Network, profiles: DataFrame, held_out: Column
) -> DataFrame:
    """Return ``predicted_state`` and the true ``state`` for each user who is held out or has no state.

    Each friend votes for their own state, with low-degree friends weighted higher. A classifier scores each
    state from its votes and population. Users with no votes fall back to the most populous state.
    """
    users = materialize(project_profiles(profiles, ["state"]))
    is_training = F.col("state").isNotNull() & ~held_out
    user_states = users.filter(is_training).withColumnRenamed("state", "choice")
    states = stage(user_states.groupBy("choice").agg(F.count("*").alias("residents")))
    largest_state = sort_descending(states.rows, "residents", ["choice"]).first()

    candidates = materialize(_candidate_states(network, user_states, states, users))
    examples = candidates.filter(is_training).withColumn(
        "label", F.col("choice") == F.col("state")
    )
    scored = with_probability(
        fit_classifier(examples, STATE_FEATURES),
        candidates.filter(~is_training),
        "chance",
    )
    best = scored.groupBy("user_id").agg(
        F.max(F.struct("chance", "choice"))["choice"].alias("choice")
    )
    predicted = F.coalesce(
        "choice", F.lit(largest_state.choice if largest_state else None)
    ).alias("predicted_state")
    return (
        users.filter(~is_training)
        .join(best, "user_id", "left")
        .select("user_id", "state", predicted)
    )


def _candidate_states(
    network: Network, user_states: DataFrame, states: Staged, users: DataFrame
) -> DataFrame:
    """Compute `STATE_FEATURES` for each user and candidate state (``choice``) that one of their friends lives in."""
    vote_weight = (1 / F.sqrt("friend_count")).alias("vote")
    voters = user_states.join(network.friend_counts, "user_id").select(
        "user_id", "choice", vote_weight
    )
    grouped = network.hubs.attach(network.friends, voters, "friend_id").groupBy(
        "user_id", "choice"
    )
    # Cast to single precision so that rounding differences from summation order don't break ties.
    votes = materialize(
        grouped.agg(
            F.sum("vote").cast("float").alias("votes"), F.count("*").alias("friends")
        )
    )
    vote_totals = (
        votes.groupBy("user_id")
        .agg(F.sum("votes").alias("turnout"))
        .join(users, "user_id")
    )
    return join_counted(
        network.hubs.join(votes, vote_totals, "user_id"),
        states.rows,
        states.count,
        "choice",
    ).select(
        *users.columns,
        "choice",
        (F.col("votes") / F.col("turnout")).alias("vote_share"),
        F.log("votes").alias("log_votes"),
        F.log("friends").alias("log_friends"),
        F.log("residents").alias("log_residents"),
    )
