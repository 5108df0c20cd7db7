"""Low-dimensional user embeddings in which users with similar graph neighborhoods are close together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.hashing import hash_fraction, hash_ids_to_fractions
from kithgraph.operators.network import Network
from kithgraph.plans.scratch import stage
from kithgraph.plans.sizing import repartition_by_load
from kithgraph.plans.union import union_all


def user_embeddings(
    network: Network, dimensions: int = 32, smoothing_steps: int = 2
) -> DataFrame:
    """Return ``friend_count`` and a unit-length ``embedding`` for every user with at least one friend.

    Uses fast random projection (Chen et al., CIKM 2019): each user starts with a pseudo-random vector, and
    each step replaces it with the normalized sum of their own and their friends' vectors. Vectors are
    down-weighted by degree so that a hub doesn't collapse all embeddings to one point.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    vectors = stage(
        _smooth_initial_vectors(network, dim_cols)
        if smoothing_steps
        else _init_vectors(network.friend_counts, dim_cols)
    )
    for _ in range(smoothing_steps - 1):
        vectors = vectors.replaced_by(_smooth_vectors(network, vectors.rows, dim_cols))
    return vectors.rows.select(
        "user_id", "friend_count", F.array(*dim_cols).alias("embedding")
    )


def _smooth_initial_vectors(network: Network, dim_cols: Sequence[str]) -> DataFrame:
    """Run the first smoothing step, deriving initial vectors from user ids after the shuffle to keep it small."""
    self_messages = network.friend_counts.withColumn("friend_id", F.col("user_id"))
    messages = stage(
        self_messages.unionByName(network.friend_index.expand(network.friend_counts))
    )

    def aggregate_batch(batch: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        src_ids, degrees, dst_ids = (
            batch[name].to_numpy() for name in ("user_id", "friend_count", "friend_id")
        )
        unique_dst, dst_indices = np.unique(dst_ids, return_inverse=True)
        unique_src, first_indices, src_indices = np.unique(
            src_ids, return_index=True, return_inverse=True
        )
        norms = np.sqrt(
            sum(
                (hash_ids_to_fractions(unique_src, dim) - 0.5) ** 2
                for dim in range(len(dim_cols))
            )
        )
        damping = np.sqrt(degrees[first_indices])
        sums = [
            np.bincount(dst_indices, degrees * (src_ids == dst_ids)).astype(np.int64)
        ]
        for dim in range(len(dim_cols)):
            initial_values = (
                (hash_ids_to_fractions(unique_src, dim) - 0.5) / norms
            ).astype(np.float32)
            sums.append(
                np.bincount(
                    dst_indices,
                    (initial_values / damping).astype(np.float32)[src_indices],
                )
            )
        return pa.record_batch(
            [unique_dst, *sums], ["user_id", "friend_count", *dim_cols]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield aggregate_batch(pa.Table.from_batches(buffered))

    regular, hot = _partition_messages(network, messages.rows, messages.count)
    id_type = dict(messages.rows.dtypes)["friend_id"]
    schema = ", ".join(
        [f"user_id {id_type}", "friend_count long", *(f"{x} double" for x in dim_cols)]
    )
    totals = regular.mapInArrow(aggregate_partition, schema)
    if network.hubs:
        totals = totals.union(
            _sum_vectors(
                hot.mapInArrow(lambda batches: map(aggregate_batch, batches), schema),
                dim_cols,
            )
        )
    return _normalize_vectors(totals, dim_cols)


def _smooth_vectors(
    network: Network, vectors: DataFrame, dim_cols: Sequence[str]
) -> DataFrame:
    """Run one smoothing step. Tasks hold few vectors per user, so shuffle raw vectors, half the size of partial sums."""
    weighted = _scale_by_degree(vectors, dim_cols).select(
        "user_id", "friend_count", F.array(*dim_cols).alias("vector")
    )
    messages = network.friend_index.expand(weighted).select(
        "friend_id", F.lit(0).alias("friend_count"), "vector"
    )
    coordinates = [
        F.col("vector")[dim].alias(name) for dim, name in enumerate(dim_cols)
    ]

    def sum_by_recipient(df: DataFrame) -> DataFrame:
        return _sum_vectors(
            df.select(
                F.col("friend_id").alias("user_id"), "friend_count", *coordinates
            ),
            dim_cols,
        )

    regular, hot = _partition_messages(
        network, messages.union(weighted), 2 * network.friendship_count
    )
    return _normalize_vectors(
        union_all(
            *map(sum_by_recipient, [regular, hot] if network.hubs else [regular])
        ),
        dim_cols,
    )


def _partition_messages(
    network: Network, messages: DataFrame, load: int
) -> tuple[DataFrame, DataFrame]:
    """Split messages into non-hub rows, repartitioned by ``friend_id``, and hub rows, left for map-side aggregation."""
    marked = network.hubs.with_ways(messages, ["friend_id"])
    is_hot = F.col("_ways") > 1
    return repartition_by_load(
        marked.filter(~is_hot).drop("_ways"), load, "friend_id"
    ), marked.filter(is_hot).drop("_ways")


def _init_vectors(users: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    random_cols = [
        (hash_fraction("user_id", seed=dim) - 0.5).alias(name)
        for dim, name in enumerate(dim_cols)
    ]
    return _normalize_vectors(users.select("*", *random_cols), dim_cols)


def _scale_by_degree(vectors: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    return vectors.withColumns(
        {x: (F.col(x) / F.sqrt("friend_count")).cast("float") for x in dim_cols}
    )


def _sum_vectors(vectors: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    return vectors.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in ("friend_count", *dim_cols)]
    )


def _normalize_vectors(vectors: DataFrame, dim_cols: Sequence[str]) -> DataFrame:
    with_norm = vectors.withColumn(
        "length", F.sqrt(sum(F.col(x) * F.col(x) for x in dim_cols))
    )
    return with_norm.withColumns(
        {x: (F.col(x) / F.col("length")).cast("float") for x in dim_cols}
    ).drop("length")
