"""Build the branching nodes of a trie using union-find over a longest common prefix (LCP) array.

After sorting, sequences that share a prefix are adjacent. Each is linked to its predecessor by an *edge* whose
depth is the length of their LCP. Edges are processed in descending order of depth. Each union creates the node at
which its two components diverge, or extends that node if it is already the root of either component.

Each task processes a bounded range of positions. It defers unions that must wait for a deeper edge crossing the
range boundary, and emits one row per remaining component. Those rows form a much smaller instance of the same
problem, so the merge is repeated over increasingly wide ranges until one component is left.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.tasks import arrow_schema, record_batch, stage_with_shuffle_cleanup
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.scratch import Staged, materialize

# Number of ranges merged into one per iteration. Each range passes on at most two rows per distinct edge depth.
_FAN_IN = 64


class ComponentRoot(NamedTuple):
    """The root node of a component, identified by its smallest member ID and its depth.

    ``shared_words`` is the total word count of the common prefixes of all edges in the component.
    """

    first: int
    depth: int
    members: int
    children: int
    leaves: int
    shared_words: int

    def seen_from(self, depth: int) -> ComponentRoot:
        """Return this root's contribution to the node at ``depth``: itself if at that depth, otherwise one child."""
        return (
            self
            if depth == self.depth
            else self._replace(depth=depth, children=1, leaves=max(self.leaves, 1))
        )


_EDGE_COLUMNS = ["place", "lcp", "lcp_words"]
_PARENT_COLUMNS = ["parent_first", "parent_depth"]
_ROW_SCHEMA = ", ".join(
    f"{name} long"
    for name in [*ComponentRoot._fields, *_PARENT_COLUMNS, *_EDGE_COLUMNS]
)


@dataclass(frozen=True)
class LcpForest:
    """The branching and terminal nodes of a trie.

    ``branches`` has one `ComponentRoot` per node at which sequences diverge or end, with the nearest such ancestor
    as its parent. The trie root has a null ``parent_first`` and a ``parent_depth`` of -1. ``ends`` maps each
    sequence's ``id`` to the ``first`` and ``depth`` of its terminal node.
    """

    branches: DataFrame
    ends: DataFrame


def build_forest(sequences: Staged, range_size: int) -> LcpForest:
    """Build the LCP forest of sorted sequences.

    ``sequences`` must have ``id``, ``length`` and ``place``, a contiguous zero-based position in sort order.
    ``lcp`` is the length of the prefix shared with the previous sequence, and ``lcp_words`` is its word count.
    """
    singleton_cols = dict(
        zip(
            ComponentRoot._fields,
            [F.col("id"), F.col("length"), *map(F.lit, (1, 0, 0, 0))],
        )
    )
    components = sequences.rows.withColumns(singleton_cols)
    is_pending = F.col("place").isNotNull()
    is_relabeled = F.col("depth") == F.col("parent_depth")
    resolved = None
    while True:
        is_last = range_size >= sequences.count
        merged = stage_with_shuffle_cleanup(
            _merge_ranges(components, range_size, is_last),
            renamed=F.count_if(is_relabeled),
        )
        if resolved is None:
            resolved = merged.rows.filter(~is_pending)
        else:
            # Update parent references: a node spanning a range boundary gains members and may get a smaller ID.
            id_mapping = (
                merged.rows.filter(is_relabeled)
                .select("first", "depth", "parent_first")
                .toDF(*_PARENT_COLUMNS, "name")
            )
            relabeled = join_counted(
                resolved, id_mapping, merged.metrics["renamed"], _PARENT_COLUMNS, "left"
            )
            relabeled = relabeled.withColumn(
                "parent_first", F.coalesce("name", "parent_first")
            ).drop("name")
            resolved = relabeled.unionByName(merged.rows.filter(~is_pending))
        if is_last:
            break
        components = merged.rows.filter(is_pending)
        range_size = range_size * _FAN_IN

    resolved = materialize(resolved.drop(*_EDGE_COLUMNS))
    canonical_ids = (
        resolved.filter(is_relabeled)
        .select("first", "depth", "parent_first")
        .distinct()
    )
    terminal_nodes = sequences.rows.withColumns(singleton_cols).join(
        canonical_ids, ["first", "depth"], "left"
    )
    terminal_nodes = terminal_nodes.select(
        "id", F.coalesce("parent_first", "first").alias("first"), "depth"
    )
    return LcpForest(resolved.filter(~is_relabeled), terminal_nodes)


def _merge_ranges(components: DataFrame, range_size: int, is_last: bool) -> DataFrame:
    schema = arrow_schema(_ROW_SCHEMA)

    def merge_group(table: pa.Table) -> pa.Table:
        columns = table.sort_by("place").to_pydict()
        roots, edges = (
            list(zip(*[columns[name] for name in names]))
            for names in (ComponentRoot._fields, _EDGE_COLUMNS)
        )
        merged = merge_range(list(map(ComponentRoot._make, roots)), edges, is_last)
        return pa.Table.from_batches([record_batch(zip(*merged), schema)])

    with_range_id = components.select(
        *ComponentRoot._fields,
        *_EDGE_COLUMNS,
        F.expr(f"place div {range_size}").alias("range"),
    )
    return with_range_id.groupBy("range").applyInArrow(merge_group, _ROW_SCHEMA)


def merge_range(
    roots: list[ComponentRoot], edges: list[tuple[int, int, int]], is_last: bool
) -> Iterator[tuple]:
    """Merge adjacent components, given each one's position and the depth and word count of its left edge.

    Yields a row with parent columns for every root merged into a node or attached as its child, and a row with edge
    columns for every remaining component. Unless ``is_last`` is set, the edge at the right boundary is unknown.
    """
    depths = [depth for _, depth, _ in edges] + [-1 if is_last else math.inf]
    # A component's representative is its leftmost member, and `ends[representative]` is its exclusive end.
    parents = list(range(len(roots)))
    ends = list(range(1, len(roots) + 1))

    def find(member: int) -> int:
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    edges_by_depth = defaultdict(list)
    for right in range(1, len(roots)):
        edges_by_depth[depths[right]].append(right)
    for depth in sorted(edges_by_depth, reverse=True):
        previous_roots: dict[int, ComponentRoot] = {}
        for right in edges_by_depth[depth]:
            left = find(right - 1)
            if max(depths[left], depths[ends[right]]) <= depth:
                previous_roots.setdefault(left, roots[left])
                previous_roots[right] = roots[right]
                roots[left] = _merge_roots(
                    roots[left].seen_from(depth),
                    roots[right].seen_from(depth),
                    edges[right][2],
                )
                parents[right], ends[left] = left, ends[right]
        for member, root in previous_roots.items():
            yield *root, roots[find(member)].first, depth, None, None, None
    for member, (root, edge) in enumerate(zip(roots, edges)):
        if parents[member] == member:
            yield (
                (*root, None, -1, None, None, None)
                if is_last
                else (*root, None, None, *edge)
            )


def _merge_roots(
    left: ComponentRoot, right: ComponentRoot, edge_words: int
) -> ComponentRoot:
    return ComponentRoot(
        min(left.first, right.first),
        left.depth,
        left.members + right.members,
        left.children + right.children,
        left.leaves + right.leaves,
        left.shared_words + right.shared_words + edge_words,
    )
