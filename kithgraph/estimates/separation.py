"""Estimate the network's degrees of separation with HyperANF (Boldi et al., WWW 2011).

Each user has a HyperLogLog sketch of all users within a given distance. Merging the sketches of a user's
friends gives the sketch for the next distance, so the search runs from all users at once, without sampling.

Sketches become dense as soon as they reach a hub, and would then be shuffled at full size along every edge. To avoid
this, users are first grouped into BFS *layers* by their distance from the highest-degree user. The sum of two users'
layers is an upper bound on their distance, so pairs within that bound are counted exactly from the layer sizes.
Sketches are kept per layer, and only for the remaining pairs (as in pruned landmark labeling; Akiba et al.,
SIGMOD 2013). Only those pairs contribute error, so when they are a small fraction of all pairs, much smaller
sketches meet the same overall error bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.paths import find_max_degree_user, compute_shortest_paths
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import materialize, stage
from kithgraph.plans.sizing import repartition_by_load
from kithgraph.plans.union import union_all

# Try this lower precision first, unless the graph has so few edges that a second pass would outweigh the savings.
_SMALL_PRECISION = 5
_FEWEST_LINKS_TO_TRY = 100_000
# Safety margin, in standard errors, added to the estimated pair count when checking the low-precision result.
_MARGIN = 3


def estimate_neighbourhood_function(
    network: Network, max_distance: int = 6, precision: int = 11, seed: int = 0
) -> DataFrame:
    """For each ``distance`` starting at 1, return a ``pair_estimate`` of the user pairs at most that many hops apart.

    Distance 1 is exact. For larger distances the standard error is at most 1.04 / sqrt(2 ** ``precision``)
    (2.3% by default), regardless of the network's size and topology.
    """
    estimates = [0] * max_distance
    if network.friendship_count:
        multi_hop_estimates = (
            _estimate_reachable_pairs(network, max_distance, precision, seed)
            if max_distance > 1
            else []
        )
        estimates = list(
            accumulate([network.friendship_count, *multi_hop_estimates], max)
        )
    exploded = F.posexplode(
        F.array(*[F.lit(estimate).cast("bigint") for estimate in estimates])
    )
    estimates_df = network.spark.range(1, numPartitions=1).select(
        exploded.alias("step", "pair_estimate")
    )
    return estimates_df.select((F.col("step") + 1).alias("distance"), "pair_estimate")


def _estimate_reachable_pairs(
    network: Network, max_distance: int, precision: int, seed: int
) -> list[int]:
    """Estimate the number of reachable pairs for each distance from 2 to ``max_distance``."""
    hubs = network.hubs
    depth = F.col("depth")
    layer = F.col("layer")
    edge_count = 2 * network.friendship_count
    depths = compute_shortest_paths(
        network, find_max_degree_user(network), max_distance
    ).select("user_id", "distance")
    layer_sizes = depths.groupBy("distance").count().collect()

    with_depths = hubs.attach_to_pair(network.friendships, depths, "left").fillna(
        max_distance + 1
    )
    forward_cols, reverse_cols = (
        [f"{name}_{side}" for name in ("user", "distance") for side in sides]
        for sides in ("ab", "ba")
    )
    non_landmark_edges = materialize(
        with_depths.filter(F.least("distance_a", "distance_b") > 0)
    )
    edges = non_landmark_edges.select(
        F.stack(F.lit(2), *forward_cols, *reverse_cols).alias(
            "user_id", "friend_id", "depth", "layer"
        )
    )

    def aggregate_sketches(df: DataFrame, sketch_agg: Column) -> DataFrame:
        """Aggregate sketches, combining map-side only for hubs. For others that would sort and enlarge every sketch."""
        with_salt_counts = hubs.with_ways(df, ["user_id"])
        is_hot = F.col("_ways") > 1
        subsets = [
            repartition_by_load(
                with_salt_counts.filter(~is_hot), edge_count, "user_id"
            ),
            *([with_salt_counts.filter(is_hot)] if hubs else []),
        ]
        return union_all(
            *[
                subset.groupBy("user_id", depth, layer).agg(sketch_agg.alias("sketch"))
                for subset in subsets
            ]
        )

    def iter_pair_counts(sketch_precision: int) -> Iterator[tuple[int, int]]:
        """For each distance, yield the exact count of ordered pairs via the landmark and an estimate of the rest."""
        with_self_loops = edges.union(
            edges.select("user_id", depth)
            .distinct()
            .select("user_id", "user_id", depth, depth)
        )
        sketches = stage(
            aggregate_sketches(
                with_self_loops,
                F.hll_sketch_agg(
                    F.xxhash64("friend_id", F.lit(seed)), sketch_precision
                ),
            )
        )
        for distance in range(2, max_distance + 1):
            # A user's own neighbourhood is covered by those of their friends, who are at most one layer deeper.
            pruned_sketches = sketches.rows.filter(depth + 1 + layer > distance).drop(
                "depth"
            )
            friend_sketches = hubs.attach(
                edges.drop("layer"), pruned_sketches, "friend_id"
            )
            estimated_pairs = F.zeroifnull(
                F.sum(F.hll_sketch_estimate("sketch") - (depth == layer).cast("int"))
            )
            next_sketches = aggregate_sketches(
                friend_sketches.filter(depth + layer > distance),
                F.hll_union_agg("sketch"),
            )
            sketches = sketches.replaced_by(next_sketches, others=estimated_pairs)
            exact_pairs = sum(
                m * (n - (a == b))
                for a, m in layer_sizes
                for b, n in layer_sizes
                if a + b <= distance
            )
            yield exact_pairs, sketches.metrics["others"]

    counts = []
    if precision > _SMALL_PRECISION and edge_count >= _FEWEST_LINKS_TO_TRY:
        counts = list(
            takewhile(
                lambda count: _is_precise_enough(*count, precision),
                iter_pair_counts(_SMALL_PRECISION),
            )
        )
    if len(counts) < max_distance - 1:
        counts = list(iter_pair_counts(precision))
    return [(exact + estimated) // 2 for exact, estimated in counts]


def _is_precise_enough(exact_pairs: int, estimated_pairs: int, precision: int) -> bool:
    """Check that the low-precision error on ``estimated_pairs`` is within the bound for ``precision`` on all pairs."""
    error, allowed_error = (
        1.04 / math.sqrt(2**bits) for bits in (_SMALL_PRECISION, precision)
    )
    upper_bound = estimated_pairs * (1 + _MARGIN * error)
    return error * upper_bound <= allowed_error * (exact_pairs + upper_bound)
