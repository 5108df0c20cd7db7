"""Queries that train models on the source tables. Each holds out some data for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.models import (
    anomalies,
    embeddings,
    invites,
    missing_fields,
    recommender,
    segments,
)
from kithgraph.operators.network import Network
from kithgraph.queries import REPORT_DATE
from kithgraph.queries.inputs import Inputs
from kithgraph.sources.tables import write_table


def _is_held_out(id_column: str) -> Column:
    return F.col(id_column) % 5 == 0


def predict_invites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a lookup leads to an invitation, for unlabeled or held-out requests."""
    inputs = Inputs(spark, data_dir)
    is_held_out = _is_held_out("request_id")
    return invites.predict_invites(
        inputs.network,
        inputs.profiles,
        inputs.pair_requests,
        is_held_out,
        inputs.output,
    )


def predict_age_from_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age from friend data for users who have no birth date or are held out."""
    inputs = Inputs(spark, data_dir)
    is_held_out = _is_held_out("user_id")
    return missing_fields.predict_ages(
        inputs.network, inputs.profiles, REPORT_DATE, is_held_out, inputs.output
    )


def predict_home_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home state from friend data for users who have no state or are held out."""
    inputs = Inputs(spark, data_dir)
    return missing_fields.predict_home_states(
        inputs.network, inputs.profiles, _is_held_out("user_id")
    )


def learned_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the friends each user will add next, and flag the predictions confirmed by the change log."""
    inputs = Inputs(spark, data_dir)
    model = recommender.train_recommender(inputs.network, inputs.profiles)
    model.save(inputs.output)
    suggestions = recommender.recommend_friends(model, inputs.network, inputs.profiles)
    return recommender.with_added_later(suggestions, inputs.friend_changes)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by friend-list size, reciprocity, age and friend age."""
    inputs = Inputs(spark, data_dir)
    return segments.user_segments(
        inputs.network, inputs.profiles, REPORT_DATE, inputs.output
    )


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an embedding per user, holding out edges whose two IDs sum to a multiple of ten."""
    inputs = Inputs(spark, data_dir)
    is_held_out = (F.col("user_id") % 10 + F.col("friend_id") % 10) % 10 == 0
    vectors = embeddings.user_embeddings(
        Network(inputs.friend_edges.filter(~is_held_out))
    )
    return write_table(
        vectors.withColumnRenamed("friend_count", "training_friends"), inputs.output
    )


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for anomalies that suggest it is fake."""
    inputs = Inputs(spark, data_dir)
    return anomalies.suspicious_accounts(
        inputs.network, inputs.profiles, inputs.friend_changes, REPORT_DATE
    )
