"""Bounding-box pruning to select which tiles of unit vectors need a pairwise comparison.

Each vector is projected to a *point*: its leading coordinates, followed by the norm of the rest. The bounding
boxes of two tiles' points give lower and upper bounds on the distance between their vectors. Distant tiles
have no links and sufficiently close tiles are fully linked, so both cases skip the comparison.

Runs of consecutive tiles also have bounding boxes, and only undecided pairs of runs are subdivided.
The cost of a dense cluster of near-duplicates therefore scales with its size, not its number of links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.cosine_tiles import SINGLE_SLACK
from kithgraph.llm.tasks import stage_with_shuffle_cleanup
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.scratch import materialize

# Log2 of the branching factor used to subdivide a run.
_BRANCH_BITS = 4
TILE_PAIR = ["label", "tile_a", "tile_b"]


@dataclass(frozen=True)
class TilePairs:
    """Pruning result. ``undecided`` holds each `TILE_PAIR` left to compare, with ``tile_a <= tile_b``.

    ``tallies`` summarizes the links of all other tile pairs. Each row gives a link count (``n_links``) for a
    ``node`` and a ``leader`` in the same connected component.
    """

    undecided: DataFrame
    tallies: list[DataFrame]


def pair_tiles(
    nodes: DataFrame, last_tile: int, num_dims: int, threshold: float
) -> TilePairs:
    """Find candidate tile pairs and count the links between fully linked tiles.

    ``nodes`` has ``node``, ``copies``, ``label``, a zero-based ``tile`` and a ``point`` of length ``num_dims``.
    """
    boxes = materialize(
        nodes.groupBy("label", "tile").agg(
            *_bounding_box_aggs("point", "point", num_dims)
        )
    )
    (min_dist_sq, max_dist_sq), radius_sq = (
        _squared_distance_bounds(num_dims),
        2 - 2 * threshold,
    )
    pairs = (
        boxes.filter(F.col("tile") == 0)
        .select("label", "tile", "tile")
        .toDF(*TILE_PAIR)
    )
    link_counts = []
    for shift in reversed(range(0, last_tile.bit_length(), _BRANCH_BITS)):
        by_run = boxes.groupBy("label", F.shiftright("tile", shift).alias("tile"))
        runs = stage_with_shuffle_cleanup(
            by_run.agg(*_bounding_box_aggs("low", "high", num_dims))
        )
        for suffix in ("_a", "_b"):
            first_child = F.shiftleft(f"tile{suffix}", _BRANCH_BITS)
            pairs = pairs.withColumn(
                f"tile{suffix}",
                F.explode(F.sequence(first_child, first_child + 2**_BRANCH_BITS - 1)),
            )
            suffixed = runs.rows.toDF(
                "label", *[name + suffix for name in runs.rows.columns[1:]]
            )
            pairs = join_counted(
                pairs, suffixed, runs.count, ["label", f"tile{suffix}"]
            )
        candidates = pairs.filter(
            (F.col("tile_a") <= F.col("tile_b"))
            & (min_dist_sq <= radius_sq + SINGLE_SLACK)
        )
        candidates = candidates.withColumn(
            "is_linked", max_dist_sq <= radius_sq - SINGLE_SLACK
        ).drop("low_a", "high_a", "low_b", "high_b")
        classified = stage_with_shuffle_cleanup(
            candidates.hint("rebalance"), linked=F.count_if("is_linked")
        )
        if classified.metrics["linked"]:
            link_counts.append(
                _link_paired_runs(nodes, classified.rows.filter("is_linked"), shift)
            )
        pairs = classified.rows.filter(~F.col("is_linked")).select(TILE_PAIR)
    return TilePairs(pairs, link_counts)


def _bounding_box_aggs(low_col: str, high_col: str, num_dims: int) -> list[Column]:
    """Return aggregates for the bounding box of a group of points or boxes, its total copies and minimum node id."""
    return [
        F.array(*[F.min(F.col(low_col)[axis]) for axis in range(num_dims)]).alias(
            "low"
        ),
        F.array(*[F.max(F.col(high_col)[axis]) for axis in range(num_dims)]).alias(
            "high"
        ),
        F.sum("copies").alias("copies"),
        F.min("node").alias("node"),
    ]


def _squared_distance_bounds(num_dims: int) -> tuple[Column, Column]:
    """Return lower and upper bounds on the squared distance between vectors in two boxes.

    The residual components beyond the leading axes may be parallel or antiparallel.
    """
    low_a, high_a, low_b, high_b = map(F.col, ("low_a", "high_a", "low_b", "high_b"))
    gaps = [
        F.greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], F.lit(0))
        for axis in range(num_dims)
    ]
    spans = [
        F.greatest(high_a[axis] - low_b[axis], high_b[axis] - low_a[axis])
        for axis in range(num_dims - 1)
    ]
    return sum(gap**2 for gap in gaps), sum(
        span**2 for span in [*spans, high_a[num_dims - 1] + high_b[num_dims - 1]]
    )


def _link_paired_runs(
    nodes: DataFrame, linked_pairs: DataFrame, shift: int
) -> DataFrame:
    """Count each node's links to all rows in the runs paired with its run, excluding its own copies."""

    def build_side(own: str, other: str) -> Column:
        aliases = {
            "run": f"tile_{own}",
            "leader": f"node_{own}",
            "other": f"tile_{other}",
            "rows": f"copies_{other}",
        }
        return F.struct(
            *[F.col(column).alias(name) for name, column in aliases.items()]
        )

    sides = linked_pairs.select(
        "label",
        F.inline(F.array_distinct(F.array(build_side("a", "b"), build_side("b", "a")))),
    )
    self_pair_count = F.count_if(F.col("run") == F.col("other")).alias("with_itself")
    runs = stage_with_shuffle_cleanup(
        sides.groupBy("label", "run", "leader").agg(
            F.sum("rows").alias("rows"), self_pair_count
        )
    )
    members = nodes.withColumn("run", F.shiftright("tile", shift))
    members = join_counted(
        members, runs.rows, runs.count, ["label", "run"], spread_by=F.xxhash64("node")
    )
    n_links = (F.col("rows") - F.col("with_itself") * F.col("copies")).alias("n_links")
    return members.select("node", n_links, "leader").union(
        linked_pairs.select("node_a", F.lit(0), "node_b")
    )
