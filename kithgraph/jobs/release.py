"""Publish the network for external analysis, with pseudonymous ids and k-anonymous profile attributes.

Replacing ids hides identities but not the graph structure: someone who knows a user's friends, or that a user
has millions of them, may still re-identify that user. A release is therefore pseudonymous, not anonymous.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.operators.edges import PAIR, listed_others
from kithgraph.operators.network import Network
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize, stage
from kithgraph.plans.union import union_all
from kithgraph.sources.tables import write_table

TRAITS = ["state", "city", "birth_decade"]
# Generalization levels, most specific first. Each user gets the first level at which enough remaining users match.
_GROUPINGS = (TRAITS, ["state", "birth_decade"], ["birth_decade"])


def publish_anonymized_network(
    network: Network,
    profiles: DataFrame,
    output: str,
    key_output: str,
    secret: str,
    min_group: int = 10,
) -> DataFrame:
    """Write the ``users`` and ``listings`` tables to the new directory ``output`` and the id mapping to ``key_output``.

    ``users`` has a ``release_id`` for every user in the network or the current ``profiles``, plus the `TRAITS` shared
    by at least ``min_group`` users. ``listings`` has the release ids of each distinct edge, excluding self-loops.
    The mapping links ``user_id`` to ``release_id``; keep it as private as ``secret``, which can regenerate it.
    Nothing is written if a group is too small. Returns the mapping with each user's traits and ``lists_count``.
    """
    release_path, key_path = (
        HadoopPath(network.spark, path) for path in (output, key_output)
    )
    if f"{key_path.uri()}/".startswith(
        f"{release_path.uri()}/"
    ) or release_path.uri().startswith(f"{key_path.uri()}/"):
        raise ValueError("the key must be kept apart from the release")
    if not secret:
        raise ValueError("the secret must not be empty")
    release_path.require_absent()
    key_path.require_absent()

    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int").alias("birth_decade")
    user_traits = network.users.join(
        profiles.select("user_id", "state", "city", decade), "user_id", "full"
    )
    hashed = generalize(user_traits, min_group).withColumn(
        "draw", _hmac_sha256(F.col("user_id"), secret)
    )
    users = materialize(
        OrderedGroups.whole(hashed, ["draw", "user_id"])
        .numbered("release_id")
        .rows.drop("draw")
    )
    require_k_anonymity(users, min_group)

    id_mapping = write_table(users.select("user_id", "release_id"), key_output)
    # Sort by release id so that neither row order nor file partitioning leaks the original ids.
    write_table(
        users.select("release_id", *TRAITS).orderBy("release_id"), f"{output}/users"
    )
    mapped_edges = network.hubs.attach_to_pair(
        listed_others(network.edges).toDF(*PAIR), id_mapping
    )
    listings = mapped_edges.select("release_id_a", "release_id_b").toDF(
        "release_id", "friend_release_id"
    )
    listings = write_table(listings.orderBy(listings.columns), f"{output}/listings")

    with_counts = users.join(
        listings.groupBy("release_id").count(), "release_id", "left"
    )
    return with_counts.select(
        "user_id", "release_id", *TRAITS, F.zeroifnull("count").alias("lists_count")
    )


def generalize(users: DataFrame, min_group: int) -> DataFrame:
    """Keep each user's `TRAITS` at the first level shared by at least ``min_group`` users, and null out the rest."""
    generalized = []
    for traits in _GROUPINGS:
        users = materialize(users)
        groups = stage(
            users.dropna(subset=traits)
            .groupBy(traits)
            .count()
            .filter(F.col("count") >= min_group)
        )
        generalized.append(
            join_counted(users, groups.rows, groups.count, traits, "left_semi").select(
                "user_id", *traits
            )
        )
        users = join_counted(users, groups.rows, groups.count, traits, "left_anti")
    return union_all(*generalized, users.select("user_id"))


def require_k_anonymity(users: DataFrame, min_group: int) -> None:
    """Raise if any combination of `TRAITS`, other than all nulls, has fewer than ``min_group`` users."""
    violations = (
        users.dropna("all", subset=TRAITS)
        .groupBy(TRAITS)
        .count()
        .filter(F.col("count") < min_group)
        .count()
    )
    if violations:
        raise ValueError(
            f"{violations} combinations of traits are shown by fewer than {min_group} users"
        )


def _hmac_sha256(value: Column, secret: str) -> Column:
    """Compute HMAC-SHA-256 (RFC 2104) of the value as text. The key is the secret's hash and appears in query plans."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    message = value.cast("string").cast("binary")
    for pad in (0x36, 0x5C):
        message = F.unhex(
            F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)
        )
    return message
