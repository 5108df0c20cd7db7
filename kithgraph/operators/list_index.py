"""An index of adjacency lists stored as bounded-size arrays, for intersection and traversal.

Shuffling a full list with each of its entries is quadratic in the list length, which does not scale to
users with millions of friends. An edge-level join is safe but shuffles one row per id. The index
combines both approaches: a short list is a single array, while a long list is hash-partitioned into
blocks, so each id maps to a known block. To intersect two lists, the one with fewer blocks is shuffled
to the other, as whole blocks if their lengths are similar and as individual ids otherwise. The cost per
pair therefore scales with its shorter list, and a long list is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.functions.ids import empty_id_array
from kithgraph.operators.edges import LISTING, drop_empty
from kithgraph.plans.hot_keys import (
    NO_HOT_KEYS,
    HotKeys,
    broadcast_if_small,
    fingerprint,
    join_counted,
    salted_join,
)
from kithgraph.plans.projection import compute_once
from kithgraph.plans.scratch import Staged, materialize, scratch_path, stage
from kithgraph.settings import HOT_KEY_ROWS, LIST_BLOCK_SIZE
from kithgraph.sources.buckets import read_buckets, write_buckets

_BLOCK_KEY = ["_owner", "_block_count", "_block"]
# Above this replication factor, shuffling one row per id is cheaper than replicating the block.
_MAX_BLOCK_COPIES = 8


def intersect_friends(pair_lists: DataFrame) -> DataFrame:
    """Replace ``friends_a`` and ``friends_b`` with their deduplicated intersection, ``shared``.

    A null list is treated as empty. The intersection is empty when both users are the same.
    """
    a, b = F.col("friends_a"), F.col("friends_b")
    shared = (
        F.when(F.col("user_a") == F.col("user_b"), empty_id_array())
        # For a single id, a membership check is far cheaper than hashing the entire other block.
        .when(F.size(a) == 1, F.when(F.array_contains(b, F.get(a, 0)), a))
        .when(F.size(b) == 1, F.when(F.array_contains(a, F.get(b, 0)), b))
        .otherwise(F.array_intersect(a, b))
    )
    return compute_once(pair_lists, shared=F.coalesce(shared, empty_id_array())).drop(
        "friends_a", "friends_b"
    )


def remove_endpoints(pairs: DataFrame) -> DataFrame:
    """Remove ``user_a`` and ``user_b`` from ``shared``, where they can appear because of self-loops."""
    return pairs.withColumn(
        "shared",
        F.array_remove(F.array_remove("shared", F.col("user_a")), F.col("user_b")),
    )


@dataclass(frozen=True)
class Overlap:
    """Adjacency list intersections, stored as one or more disjoint ``shared`` arrays per user pair.

    Each partial result includes the pair's columns and both list sizes, ``size_a`` and ``size_b``.
    """

    pieces: DataFrame

    @property
    def _pair_columns(self) -> list[str]:
        return [name for name in self.pieces.columns if name != "shared"]

    def third_parties(self) -> Overlap:
        """Remove each pair's own ids from ``shared`` and drop pairs whose intersection is then empty."""
        return Overlap(drop_empty(remove_endpoints(self.pieces), "shared"))

    def per_pair(self, *aggregates: Column) -> DataFrame:
        return self.pieces.groupBy(self._pair_columns).agg(*aggregates)

    def counts(self) -> DataFrame:
        """Return one row per pair with ``shared_count``, without collecting the ids into a list."""
        return self.per_pair(F.sum(F.size("shared")).alias("shared_count"))

    def lists(self) -> DataFrame:
        """Return one row per pair with ``shared`` sorted ascending. Only ids in the intersection are aggregated."""
        return self.per_pair(
            F.sort_array(F.flatten(F.collect_list("shared"))).alias("shared")
        )

    def sorted_lists(self, sort_key: Column) -> DataFrame:
        """Return `lists` sorted by an expression over the pair, using a single range-partitioning shuffle.

        Partial results are materialized first so that sampling the range bounds does not recompute the intersections.
        The sort key is evaluated both before and after the shuffle, since it can be larger than a partial result.
        """
        partitioned = Overlap(
            materialize(self.pieces)
            .repartitionByRange(sort_key)
            .withColumn("_order", sort_key)
        )
        return partitioned.lists().sortWithinPartitions("_order").drop("_order")

    def ids(self, name: str = "friend_id") -> DataFrame:
        """Explode ``shared`` into one row per pair and shared id."""
        return self.pieces.withColumn(name, F.explode("shared")).drop(
            "shared", "size_a", "size_b"
        )


@dataclass(frozen=True)
class ListIndex:
    """Materialized adjacency list blocks, with metadata on multi-block lists and blocks skewed by hot ids."""

    _blocks: DataFrame
    _long_lists: Staged
    _crowded: Staged | None

    @classmethod
    def build(cls, listings: DataFrame, has_repeats: bool = False) -> ListIndex:
        """Build an index from non-null ``user_id``, ``friend_id`` rows. The input should be cheap to rescan.

        Rows must be distinct unless ``has_repeats`` is set, which deduplicates each block without an extra shuffle.
        """
        block_size = LIST_BLOCK_SIZE.get(listings.sparkSession)
        edges = listings.select(LISTING).withColumnRenamed("user_id", "_owner")
        # Round up to a power of two so that each block of a shorter list maps to whole blocks of a longer one.
        block_count = F.pow(2, F.ceil(F.log2(F.col("_size") / block_size))).cast("int")
        sizes = edges.groupBy("_owner").agg(F.count("*").alias("_size"))
        metrics = {
            "blocks": F.zeroifnull(F.sum("_block_count")),
            "longest": F.zeroifnull(F.max("_size")),
        }
        long_lists = stage(
            sizes.filter(F.col("_size") > block_size).withColumn(
                "_block_count", block_count
            ),
            **metrics,
        )
        keyed = _with_block_layout(edges, "_owner", long_lists)
        keyed = keyed.withColumn(
            "_block", _block_id(F.col("friend_id"), F.col("_block_count"))
        )
        # Map-side aggregation is only worthwhile when it removes duplicates.
        df, collect_fn = (
            (keyed, F.collect_set)
            if has_repeats
            else (keyed.repartition(*_BLOCK_KEY), F.collect_list)
        )
        blocks = materialize(
            df.groupBy(_BLOCK_KEY).agg(collect_fn("friend_id").alias("_ids"))
        )
        skewed_blocks = _find_skewed_blocks(edges, long_lists)
        if has_repeats and long_lists.count:
            by_owner = blocks.filter(F.col("_block_count") > 1).groupBy("_owner")
            recounted = by_owner.agg(
                F.sum(F.size("_ids")).alias("_size"),
                F.max("_block_count").alias("_block_count"),
            )
            long_lists = stage(recounted, **metrics)
        return cls(blocks, long_lists, skewed_blocks)

    def with_block_count(self, df: DataFrame, user_col: str, name: str) -> DataFrame:
        """Add the block count of the user in ``user_col`` as column ``name``. A short list has one block."""
        return _with_block_layout(df, user_col, self._long_lists).select(
            *df.columns, F.col("_block_count").alias(name)
        )

    def restricted(
        self, users: DataFrame, user_count: int, how: str = "left_semi"
    ) -> ListIndex:
        """Materialize an index filtered to the ``user_count`` distinct ``users``. Use ``left_anti`` to exclude them."""
        block_keys = self._blocks_of(users.select("user_id"), user_count)
        return replace(
            self, _blocks=materialize(self._blocks.join(block_keys, _BLOCK_KEY, how))
        )

    def for_lookups(self) -> Callable[[DataFrame, int], ListIndex]:
        """Write the blocks to buckets and return a variant of `restricted` that uses bucket pruning."""
        spark = self._blocks.sparkSession
        index_path = HadoopPath(spark, scratch_path(spark, "index"))
        write_buckets(self._blocks, index_path, _BLOCK_KEY, self._blocks.count())

        def load_index_for_users(users: DataFrame, user_count: int) -> ListIndex:
            block_keys = self._per_block(users.select(F.col("user_id").alias("_owner")))
            candidate_blocks = read_buckets(
                spark, [index_path], self._blocks.schema, block_keys.select(_BLOCK_KEY)
            )
            return replace(self, _blocks=candidate_blocks).restricted(users, user_count)

        return load_index_for_users

    def expand(
        self,
        df: DataFrame,
        on: str = "user_id",
        name: str = "friend_id",
        hot: HotKeys = NO_HOT_KEYS,
    ) -> DataFrame:
        """Join each row to the adjacency list of the user in column ``on`` and explode it into column ``name``."""
        blocks = self._join_blocks(
            self._per_block(df.withColumn("_owner", F.col(on))), "inner", hot
        )
        return blocks.select(*df.columns, F.explode("_ids").alias(name))

    def lists_of(
        self, users: DataFrame, row_count: int, rows_per_user: int = 1
    ) -> DataFrame:
        """Like `expand`, for bounded total and per-user row counts. Small inputs are broadcast to avoid a shuffle."""
        blocks = self._blocks.join(
            self._blocks_of(users, row_count, rows_per_user), _BLOCK_KEY
        )
        return blocks.select(*users.columns, F.explode("_ids").alias("friend_id"))

    def lookup_pair_lists(
        self, pairs: DataFrame, hot: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        """Join each distinct pair to aligned chunks of its adjacency lists, ``friends_a`` and ``friends_b``.

        Every pair produces at least one row, with the full list sizes ``size_a`` and ``size_b``. A chunk is
        null if the user has no list. An id in both lists appears in both chunks of exactly one row. ``hot``
        identifies users whose pair count far exceeds their list length.
        """
        layout = _with_block_layout(
            _with_block_layout(pairs, "user_a", self._long_lists, "_a"),
            "user_b",
            self._long_lists,
            "_b",
        )
        blocks_a = F.col("_block_count_a")
        blocks_b = F.col("_block_count_b")

        def choose_column(if_a_is_source: str, if_b_is_source: str) -> Column:
            return F.when(blocks_a <= blocks_b, F.col(if_a_is_source)).otherwise(
                F.col(if_b_is_source)
            )

        source = {
            "_owner": choose_column("user_a", "user_b"),
            "_block_count": F.least(blocks_a, blocks_b),
        }
        target = {
            "_owner": choose_column("user_b", "user_a"),
            "_block_count": F.greatest(blocks_a, blocks_b),
        }
        source_blocks = self._join_blocks(
            _explode_blocks(layout.withColumns(source)), "left", hot, self._crowded
        )
        routed = _route_blocks(
            source_blocks.withColumn("_sent_size", F.array_size("_ids")), target
        )
        joined = self._join_blocks(routed, "left", hot, self._crowded).withColumn(
            "_met_size", F.array_size("_ids")
        )
        return joined.select(
            *pairs.columns,
            F.coalesce(
                "_size_a", choose_column("_sent_size", "_met_size"), F.lit(0)
            ).alias("size_a"),
            F.coalesce(
                "_size_b", choose_column("_met_size", "_sent_size"), F.lit(0)
            ).alias("size_b"),
            choose_column("_part", "_ids").alias("friends_a"),
            choose_column("_ids", "_part").alias("friends_b"),
        )

    def overlap(self, pairs: DataFrame, hot: HotKeys = NO_HOT_KEYS) -> Overlap:
        """Intersect the adjacency lists of each distinct pair, preserving any extra columns of ``pairs``."""
        return Overlap(intersect_friends(self.lookup_pair_lists(pairs, hot)))

    def _blocks_of(
        self, users: DataFrame, row_count: int, rows_per_user: int = 1
    ) -> DataFrame:
        max_rows = row_count + rows_per_user * self._long_lists.metrics["blocks"]
        return broadcast_if_small(
            self._per_block(users.withColumn("_owner", F.col("user_id"))), max_rows
        )

    def _per_block(self, df: DataFrame) -> DataFrame:
        return _explode_blocks(
            _with_block_layout(df, "_owner", self._long_lists).drop("_size")
        )

    def _join_blocks(
        self, df: DataFrame, how: str, hot: HotKeys, skewed_blocks: Staged | None = None
    ) -> DataFrame:
        """Join rows to their blocks, salting any block skewed by a hot owner or by a frequently looked-up id."""
        if not hot and not skewed_blocks:
            return df.join(self._blocks, _BLOCK_KEY, how)
        spark = df.sparkSession
        block_count = F.col("_block_count")
        tasks_per_list = F.ceil(
            block_count * (LIST_BLOCK_SIZE.get(spark) / HOT_KEY_ROWS.get(spark))
        )
        # Blocks already distribute a hot owner's rows, so salting only needs to add the remaining parallelism.
        salt_factor = F.ceil(F.col("_owner_ways") / tasks_per_list)
        sides = [
            hot.with_ways(side, ["_owner"], "_owner_ways")
            for side in (df, self._blocks)
        ]
        if skewed_blocks:
            with_slots = [
                side.withColumn("_slot", (block_count + F.col("_block")).cast("bigint"))
                for side in sides
            ]
            sides = [
                join_counted(
                    side, skewed_blocks.rows, skewed_blocks.count, "_slot", "left"
                )
                for side in with_slots
            ]
            block_salt_factor = F.greatest(
                "_owner_ways", F.least(tasks_per_list, "_crowd_ways")
            )
            salt_factor = F.when(
                F.col("_crowd_ways").isNotNull(), block_salt_factor
            ).otherwise(salt_factor)
        return salted_join(*sides, _BLOCK_KEY, salt_factor, how).drop(
            "_owner_ways", "_slot", "_crowd_ways"
        )


def _find_skewed_blocks(edges: DataFrame, long_lists: Staged) -> Staged | None:
    """Find the blocks that hot friend ids hash to, and the salt factor each one needs.

    Block counts are powers of two, so ``_slot`` (block count plus block id) uniquely identifies a block position.
    """
    # Only very long lists are joined to enough other lists for a hot id to skew one of their blocks.
    hot_ids = HotKeys.find(edges, "friend_id", at_most=long_lists.metrics["longest"])
    if not hot_ids:
        return None
    block_counts = [
        2**power for power in range(1, long_lists.metrics["blocks"].bit_length())
    ]
    slots = F.explode(
        F.array(*[n + F.pmod("_fingerprint", F.lit(n)) for n in block_counts])
    ).alias("_slot")
    return stage(
        hot_ids.table.select(slots, "_ways")
        .groupBy("_slot")
        .agg(F.max("_ways").alias("_crowd_ways"))
    )


def _route_blocks(source_blocks: DataFrame, target: dict[str, Column]) -> DataFrame:
    """Rekey source blocks to the ``target`` list's blocks that could contain their ids, keeping the ids in ``_part``."""
    ids = F.col("_ids")
    block_count = F.col("_block_count")
    target_count = target["_block_count"]
    as_block = ids.isNotNull() & (
        target_count / block_count <= F.least(F.size(ids), F.lit(_MAX_BLOCK_COPIES))
    )
    # The routing key is a target block id when the whole block is replicated, and a single friend id otherwise.
    routing_keys = F.when(
        as_block, F.sequence("_block", target_count - 1, block_count)
    ).otherwise(ids)
    key = F.col("_stop")
    # A pair with no source list can use any target block, so hash the source user's id to avoid skew.
    target_block = F.when(as_block, key.cast("int")).otherwise(
        _block_id(F.coalesce(key, "_owner"), target_count)
    )
    chunk = F.when(as_block, ids).when(key.isNotNull(), F.array(key))
    routed = source_blocks.withColumn("_stop", F.explode_outer(routing_keys))
    return routed.withColumns({**target, "_block": target_block, "_part": chunk}).drop(
        "_ids", "_stop"
    )


def _block_id(friend_id: Column, block_count: Column) -> Column:
    return F.pmod(fingerprint(friend_id), block_count).cast("int")


def _explode_blocks(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_block_count") - 1))
    )


def _with_block_layout(
    df: DataFrame, user_col: str, long_lists: Staged, suffix: str = ""
) -> DataFrame:
    """Add the ``_block_count`` and ``_size`` of each user's list. ``_size`` is null for single-block lists."""
    size_col = f"_size{suffix}"
    count_col = f"_block_count{suffix}"
    if long_lists.count == 0:
        return df.withColumns(
            {size_col: F.lit(None).cast("bigint"), count_col: F.lit(1)}
        )
    joined = join_counted(
        df,
        long_lists.rows.toDF(user_col, size_col, count_col),
        long_lists.count,
        user_col,
        "left",
    )
    return joined.withColumn(count_col, F.coalesce(count_col, F.lit(1)))
