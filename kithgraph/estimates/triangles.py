"""The number of triangles, to size a full shared-friends run before paying for it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import hash_fraction
from kithgraph.operators.edges import PAIR
from kithgraph.operators.network import Network
from kithgraph.operators.structure import build_forward_index
from kithgraph.plans.scratch import materialize

_STANDARD_ERRORS = 4
_SAMPLE_GROWTH = 8


def estimate_triangle_count(
    network: Network, tolerance: float = 0.05, sample_size: int = 50_000
) -> DataFrame:
    """Return one row with the exact number of ``friendships`` and a ``triangle_estimate``.

    Samples about ``sample_size`` edges by hash, counts the triangles that start at each, and scales by the
    sampling weight. An edge between two users with long adjacency lists can start many triangles, so those
    edges are always included. The sample grows until four standard errors fit within ``tolerance`` or it
    includes every edge.
    """
    index = build_forward_index(network.friendships)
    with_block_counts = index.with_block_count(
        network.friendships, "user_a", "blocks_a"
    )
    with_block_counts = index.with_block_count(with_block_counts, "user_b", "blocks_b")
    triangle_count = F.size("shared")
    weight = F.col("weight")

    inverse_sample_rate = max(network.friendship_count // sample_size, 1)
    while True:
        sampling_weight = (
            F.when(F.least("blocks_a", "blocks_b") > 1, 1)
            .otherwise(inverse_sample_rate)
            .cast("bigint")
        )
        sample = with_block_counts.select(
            *PAIR, sampling_weight.alias("weight")
        ).filter(hash_fraction(*PAIR) * weight < 1)
        totals = materialize(
            index.overlap(sample, network.hubs).pieces.agg(
                F.lit(network.friendship_count).cast("bigint").alias("friendships"),
                F.zeroifnull(F.sum(triangle_count * weight)).alias("triangle_estimate"),
                F.zeroifnull(F.sum(triangle_count**2 * weight * (weight - 1))).alias(
                    "variance"
                ),
            )
        )
        _, estimate, variance = totals.first()
        if (
            inverse_sample_rate == 1
            or _STANDARD_ERRORS * math.sqrt(variance) < tolerance * estimate
        ):
            return totals.drop("variance")
        inverse_sample_rate = max(inverse_sample_rate // _SAMPLE_GROWTH, 1)
