"""Merges duplicate accounts so that reports count each person once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.graph.components import connected_components
from kithgraph.graph.contraction import assign_group_ids
from kithgraph.operators.edges import LISTING
from kithgraph.operators.network import Network
from kithgraph.operators.similarity import duplicate_accounts
from kithgraph.sources.tables import write_table


def merge_accounts(
    network: Network, profiles: DataFrame, output_path: str
) -> DataFrame:
    """Merge each connected component of `duplicate_accounts` into its smallest id and return the merged listings.

    Writes the tables ``retired`` (``user_id`` to ``survivor_id``), ``profiles`` and ``listings`` under
    ``output_path``, which must not exist. A merged listing has the earliest ``added_at`` and the ``source_count``
    of its source listings. Listings between two accounts of the same person are dropped. Raises ``RuntimeError``
    if a retired id remains in the written profiles or listings.
    """
    HadoopPath(network.spark, output_path).require_absent()
    components = assign_group_ids(
        connected_components(duplicate_accounts(network, profiles)), "survivor"
    )
    duplicates = components.filter(F.col("user_id") != F.col("survivor_id")).select(
        "user_id", "survivor_id"
    )
    retired = write_table(duplicates, f"{output_path}/retired")
    remaining = write_table(
        profiles.join(retired, "user_id", "left_anti"), f"{output_path}/profiles"
    )

    listings = (
        network.edges.dropna(subset=LISTING)
        .groupBy(LISTING)
        .agg(F.min("added_at").alias("added_at"))
    )
    for id_col in LISTING:
        listings = network.hubs.attach(
            listings, retired, id_col, f"_of_{id_col}", "left"
        )
    owner, friend = (
        F.coalesce(f"survivor_id_of_{id_col}", id_col) for id_col in LISTING
    )
    merged = write_table(
        listings.filter((owner != friend) | (F.col("user_id") == F.col("friend_id")))
        .groupBy(owner.alias("user_id"), friend.alias("friend_id"))
        .agg(F.min("added_at").alias("added_at"), F.count("*").alias("source_count")),
        f"{output_path}/listings",
    )

    output_ids = (
        merged.select(F.explode(F.array(*LISTING)).alias("user_id"))
        .union(remaining.select("user_id"))
        .distinct()
    )
    if stale_account := output_ids.join(retired, "user_id").first():
        raise RuntimeError(
            f"retired account {stale_account.user_id} is still in {output_path}"
        )
    return merged
