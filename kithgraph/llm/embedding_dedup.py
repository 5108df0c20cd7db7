"""Exact near-duplicate detection for embeddings: all pairs that meet a cosine threshold, and their components.

Identical vectors are deduplicated into one *node*. Nodes are sorted along their principal axes and split into *tiles*
of bounded size, however large a label is. Each tile pair that `kithgraph.llm.tile_pairs` cannot resolve as a
whole is one unit of work for `kithgraph.llm.cosine_tiles`. Each unit emits a link count and a group leader per node
instead of individual links, so it never outputs more rows than it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithgraph.graph.components import connected_components
from kithgraph.graph.contraction import with_leaders
from kithgraph.llm.cosine_tiles import (
    find_similar_pairs,
    split_into_blocks,
    union_groups,
)
from kithgraph.llm.tasks import arrow_schema, stage_with_shuffle_cleanup
from kithgraph.llm.tile_pairs import TILE_PAIR, pair_tiles
from kithgraph.llm.vectors import is_valid_vector, to_padded_matrix, normalize_rows
from kithgraph.operators.edges import PAIR
from kithgraph.plans.hot_keys import HotKeys, join_counted
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import Staged, materialize
from kithgraph.plans.union import union_all

# Maximum number of vector elements per tile.
_TILE_VALUES = 1 << 21
# Number of leading axes used for a tile's bounding box.
_BOX_AXES = 12
_CELL_BITS = 40
_VECTORS_AT_ONCE = 2_048
_PLACES = "cell long, point array<float>"
_TALLIES = "node long, n_links long, leader long"


@dataclass(frozen=True)
class PrincipalAxes:
    """PCA of unit vectors: orthonormal column ``axes``, ``means`` and descending standard deviations (``spreads``)."""

    axes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, nodes: DataFrame, dimensions: int) -> PrincipalAxes:
        """Fit on every ``vector``. Tasks emit the lower triangle of a symmetric moment matrix, and Spark sums them."""

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((dimensions + 1, dimensions + 1))
            for _, unit_vectors in _iter_unit_vectors(batches, dimensions):
                augmented = np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
                moments += augmented.T @ augmented
            indices = np.flatnonzero(np.tril(moments))
            yield pa.record_batch([indices, moments.flat[indices]], ["entry", "value"])

        partial_moments = nodes.select("vector").mapInArrow(
            compute_moments, "entry long, value double"
        )
        indices, values = (
            partial_moments.groupBy("entry").sum("value").toArrow().columns
        )
        moments = np.zeros((dimensions + 1, dimensions + 1))
        moments.flat[indices.to_numpy()] = values.to_numpy()
        moments /= max(moments[-1, -1], 1)
        mean = moments[-1, :-1]
        variances, axes = np.linalg.eigh(
            moments[:-1, :-1] - np.outer(mean, mean), UPLO="L"
        )
        return cls(
            axes[:, ::-1].copy(), mean @ axes[:, ::-1], np.sqrt(np.abs(variances[::-1]))
        )

    def cells(self, rotated: np.ndarray) -> np.ndarray:
        """Return locality-preserving cell ids. Each bit bisects the axis with the largest remaining spread."""
        offsets = rotated - self.means
        spreads = self.spreads.copy()
        cells = np.zeros(len(rotated), np.int64)
        for _ in range(_CELL_BITS):
            axis = spreads.argmax()
            is_above = offsets[:, axis] > 0
            cells = 2 * cells + is_above
            offsets[:, axis] -= np.where(is_above, spreads[axis], -spreads[axis])
            spreads[axis] /= 2
        return cells


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float,
    label: str | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold`` and they match on the
    ``label`` column, if given. ``component_id`` is the smallest id in the connected component, and the rows with
    that id are ``kept``. ``tile_size`` defaults to the number of vectors that fit in 16 MB and does not affect results.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or non-finite
    element. Shorter vectors are zero-padded. Duplicate rows count as separate vectors. Rows with a null id are
    included, but ``component_id`` is null only if no row in the component has an id.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"a cosine lies between -1 and 1, but the threshold is {threshold}"
        )
    vector = F.col("embedding")
    group = F.col(label) if label else F.lit(0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        group.alias("label"),
        vector.alias("vector"),
    )
    # Join rows back to their node on a 128-bit hash to avoid shuffling the vectors twice.
    hashes = [
        F.xxhash64(F.lit(seed), "label", "vector").alias(f"hash_{seed}")
        for seed in range(2)
    ]
    is_valid = F.col("label").isNotNull() & is_valid_vector(F.col("vector"))

    nodes = stage_with_shuffle_cleanup(
        rows.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select("*", *hashes, F.monotonically_increasing_id().alias("node")),
        dimensions=F.max(F.size("vector")),
    )
    components = _assign_component_ids(nodes, _count_links(nodes, threshold, tile_size))

    # Invalid rows get a join key that matches no node and spreads them across partitions to avoid skew.
    unmatched_key = F.struct(
        F.xxhash64("vec_id").alias("hash_0"), F.lit(None).cast("long").alias("hash_1")
    )
    keyed = stage_with_shuffle_cleanup(
        rows.select(
            "vec_id",
            F.inline(
                F.array(F.when(is_valid, F.struct(hashes)).otherwise(unmatched_key))
            ),
        )
    )
    hot_keys = HotKeys.find(keyed.rows, "hash_0", at_most=keyed.count - nodes.count + 1)
    component_id = F.coalesce("component_id", "vec_id")
    return hot_keys.join(keyed.rows, components, ["hash_0", "hash_1"], "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _iter_unit_vectors(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_AT_ONCE):
            chunk = batch.slice(start, _VECTORS_AT_ONCE)
            yield chunk, normalize_rows(to_padded_matrix(chunk["vector"], dimensions))


def _count_links(nodes: Staged, threshold: float, tile_size: int | None) -> DataFrame:
    """Return partial ``n_links`` counts per ``node``, each with a ``leader`` from the node's component."""
    dimensions = nodes.metrics["dimensions"] or 1
    basis = nodes.rows.sparkSession.sparkContext.broadcast(
        PrincipalAxes.of(nodes.rows, dimensions)
    )
    with_cells = materialize(
        _assign_cells(nodes.rows.select("node", "label", "copies", "vector"), basis)
    )
    hot_labels = HotKeys.find(with_cells, "label", at_most=nodes.count)
    numbered = (
        OrderedGroups.of(with_cells, ["label"], ["cell", "node"], hot_labels)
        .numbered("seat")
        .rows
    )
    tile = F.floor(
        (F.col("seat") - 1) / (tile_size or max(1, _TILE_VALUES // dimensions))
    )
    tiled = stage_with_shuffle_cleanup(
        numbered.withColumn("tile", tile), last_tile=F.zeroifnull(F.max("tile"))
    )

    pairs = pair_tiles(
        tiled.rows,
        tiled.metrics["last_tile"],
        min(dimensions, _BOX_AXES) + 1,
        threshold,
    )
    pairs_by_tile = stage_with_shuffle_cleanup(
        pairs.undecided.withColumn(
            "tile", F.explode(F.array_distinct(F.array("tile_a", "tile_b")))
        )
    )
    members = tiled.rows.drop("cell", "point").join(
        nodes.rows.select("node", "vector"), "node"
    )
    pair_members = join_counted(
        members,
        pairs_by_tile.rows,
        pairs_by_tile.count,
        ["label", "tile"],
        spread_by=F.col("seat"),
    )
    return union_all(_compare_tiles(pair_members, basis, threshold), *pairs.tallies)


def _assign_cells(nodes: DataFrame, basis: Broadcast[PrincipalAxes]) -> DataFrame:
    """Replace each ``vector`` with its ``cell`` id and a ``point`` of its leading coordinates and suffix norm."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_unit_vectors(batches, len(basis.value.axes)):
            rotated = unit_vectors @ basis.value.axes
            points = np.column_stack(
                [rotated[:, :_BOX_AXES], np.linalg.norm(rotated[:, _BOX_AXES:], axis=1)]
            )
            with_cells = batch.drop_columns("vector").append_column(
                "cell", pa.array(basis.value.cells(rotated))
            )
            yield with_cells.append_column(
                "point", pa.array(list(points.astype(np.float32)))
            )

    return nodes.mapInArrow(
        project_batches,
        StructType([*nodes.drop("vector").schema, *StructType.fromDDL(_PLACES)]),
    )


def _compare_tiles(
    pair_members: DataFrame, basis: Broadcast[PrincipalAxes], threshold: float
) -> DataFrame:
    """Count the links between the two tiles of each pair, or within a tile that is paired with itself."""
    schema = arrow_schema(_TALLIES)

    def compare_tile_pair(rows: pa.Table) -> pa.Table:
        rows, axes = rows.sort_by("seat"), basis.value.axes
        ids, copies, tiles = (
            rows[name].to_numpy() for name in ("node", "copies", "tile")
        )
        vectors = to_padded_matrix(rows["vector"], len(axes))
        split_index = np.count_nonzero(tiles == tiles[0])
        left = split_into_blocks(vectors[:split_index], axes)
        right = split_into_blocks(vectors[split_index:], axes, split_index) or left
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left_rows, right_rows in find_similar_pairs(left, right, threshold):
            np.add.at(link_counts, left_rows, copies[right_rows])
            np.add.at(link_counts, right_rows, copies[left_rows])
            union_groups(roots, left_rows, right_rows)
        linked = np.flatnonzero(link_counts)
        return pa.table(
            [ids[linked], link_counts[linked], ids[roots[linked]]], schema=schema
        )

    return pair_members.groupBy(TILE_PAIR).applyInArrow(compare_tile_pair, _TALLIES)


def _assign_component_ids(nodes: Staged, link_counts: DataFrame) -> DataFrame:
    """Return the hashes, ``n_links`` and ``component_id`` of every node. A node's duplicates link to each other.

    Only nodes with multiple leaders connect groups, so connected components runs on the leaders alone.
    """
    leaders = F.col("leaders")
    node_cols = ["hash_0", "hash_1", "first_id"]
    duplicate_links = nodes.rows.select(
        "node", *node_cols, (F.col("copies") - 1).alias("n_links")
    )
    aggs = F.sum("n_links").alias("n_links"), F.collect_set("leader").alias("leaders")
    by_node = (
        union_all(duplicate_links, link_counts)
        .groupBy("node")
        .agg(*[F.max(name).alias(name) for name in node_cols], *aggs)
    )
    aggregated = stage_with_shuffle_cleanup(
        by_node, joints=F.count_if(F.size(leaders) > 1)
    )
    members = aggregated.rows.withColumn(
        "leader", F.coalesce(F.array_min(leaders), "node")
    )
    hot_leaders = HotKeys.find(members, "leader", at_most=nodes.count)

    component_ids = members.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    if aggregated.metrics["joints"]:
        leader_edges = members.select(
            "leader", F.explode(F.array_remove(leaders, F.col("leader")))
        ).distinct()
        component_ids = _merge_component_ids(component_ids, leader_edges)
    return hot_leaders.join(members, component_ids, "leader").select(
        "hash_0", "hash_1", "n_links", "component_id"
    )


def _merge_component_ids(names: DataFrame, joints: DataFrame) -> DataFrame:
    """Assign each ``leader`` in ``names`` the smallest ``component_id`` reachable through the edges in ``joints``."""
    merged = stage_with_shuffle_cleanup(
        with_leaders(
            names.toDF("user_id", "first_id"), connected_components(joints.toDF(*PAIR))
        )
    )
    min_ids = merged.rows.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    resolved = HotKeys.find(merged.rows, "leader", at_most=merged.count).join(
        merged.rows, min_ids, "leader"
    )
    return resolved.select(F.col("user_id").alias("leader"), "component_id")
