"""Link 64-bit fingerprints within a given Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, any fingerprint within ``distance`` is within the threshold in at least one partition
(Qin et al., ICDE 2018). Thresholds are chosen per fingerprint, so the search can skip partitions where
its bit pattern is common and use a larger radius where it is rare.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.tasks import arrow_schema, record_batch
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.scratch import materialize, stage

BITS = 64
# Maximum bit width of the histograms used to estimate candidate counts.
_HISTOGRAM_BITS = 11
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
_PROBE_COST = 100.0


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    max_bucket_rows: int = 4096,
) -> DataFrame:
    """Return ``left``, ``right`` edges with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must have a long column ``fingerprint``. Each candidate bucket is verified in one task,
    which emits a spanning forest instead of every pair. Buckets larger than ``max_bucket_rows`` are never
    collected into one task; `_link_skewed_buckets` links them in linear time. ``num_partitions``, the number
    of bit partitions, defaults to the cheapest for the fingerprint count. Neither setting affects connectivity.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}, not {distance}")
    distinct = stage(fingerprints.select("fingerprint").distinct())
    groups = group_correlated_bits(
        _compute_bit_correlations(distinct.rows),
        num_partitions or _choose_partition_count(distinct.count, distance),
    )
    entries = materialize(
        _build_bucket_entries(
            distinct.rows, _build_partition_histograms(distinct.rows, groups), distance
        )
    )

    bucket_keys = ["part", "signature"]
    skewed_buckets = stage(
        entries.groupBy(bucket_keys)
        .count()
        .filter(F.col("count") > max_bucket_rows)
        .select(bucket_keys)
    )
    links = _verify_buckets(
        join_counted(
            entries, skewed_buckets.rows, skewed_buckets.count, bucket_keys, "left_anti"
        ),
        distance,
    )
    if skewed_buckets.count:
        skewed_entries = join_counted(
            entries, skewed_buckets.rows, skewed_buckets.count, bucket_keys, "left_semi"
        )
        links = links.union(_link_skewed_buckets(skewed_entries, distance))
    return links.distinct()


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["fingerprint"].to_numpy().astype("<i8")
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _aggregate_bit_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``count_fn(bits)``, an array of ``size`` counts, over all fingerprints."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_unpack_bits(batch)) for batch in batches), np.zeros(size)
        )
        indices = np.flatnonzero(counts)
        yield pa.record_batch([indices, counts[indices]], ["cell", "count"])

    totals = np.zeros(size)
    partial_sums = fingerprints.mapInArrow(sum_batches, "cell long, count double")
    for index, count in partial_sums.groupBy("cell").sum("count").collect():
        totals[index] = count
    return totals


def _compute_bit_correlations(fingerprints: DataFrame) -> np.ndarray:
    def compute_gram_matrix(bits: np.ndarray) -> np.ndarray:
        augmented = np.c_[bits, np.ones(len(bits))]
        return (augmented.T @ augmented).ravel()

    sums = _aggregate_bit_counts(
        fingerprints, compute_gram_matrix, (BITS + 1) ** 2
    ).reshape(BITS + 1, BITS + 1)
    moments = sums / max(sums[BITS, BITS], 1)
    covariance = moments[:BITS, :BITS] - np.outer(
        moments[BITS, :BITS], moments[BITS, :BITS]
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return covariance / np.outer(stddev, stddev)


def group_correlated_bits(correlations: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into ``num_groups`` balanced groups, greedily adding the bit most correlated with each."""
    strength = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(correlations)))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    int(
                        strength[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flips) for flips in range(radius + 1))


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` of the given bits set, starting with the zero mask."""
    masks = [
        sum(1 << bit for bit in subset)
        for flips in range(radius + 1)
        for subset in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _choose_partition_count(fingerprint_count: int, distance: int) -> int:
    """Return the bit partition count with the lowest estimated cost.

    Wider partitions need more probes but produce fewer false positives, which pays off as the table grows.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        probes = sum(
            _hamming_ball_size(width, (distance - part) // num_partitions)
            for part in range(num_partitions)
        )
        return probes * (_PROBE_COST + fingerprint_count / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


@dataclass(frozen=True)
class _BitPartition:
    """A group of bit positions, with a histogram of all fingerprints for each chunk from `_split_bit_chunks`."""

    bits: list[int]
    histograms: list[np.ndarray]

    def costs(self, bits: np.ndarray, distance: int) -> np.ndarray:
        """Estimate each fingerprint's cost for every threshold from -1 to ``distance``.

        Chunks are assumed to be independent, so their distance distributions are convolved.
        """
        radii = range(distance + 1)
        total = max(self.histograms[0].sum(), 1)
        expected = [np.full(len(bits), total * (radius == 0)) for radius in radii]
        for chunk, histogram in zip(_split_bit_chunks(self.bits), self.histograms):
            values, masks = np.arange(1 << len(chunk)), _hamming_ball_masks(
                range(len(chunk)), distance
            )
            counts_by_radius = [
                histogram[values[:, None] ^ masks[np.bitwise_count(masks) == radius]]
                for radius in radii
            ]
            probs = np.array(
                [counts.sum(axis=1) / total for counts in counts_by_radius]
            )[:, _bits_to_int(bits, chunk)]
            expected = [
                sum(
                    expected[radius - flips] * probs[flips]
                    for flips in range(radius + 1)
                )
                for radius in radii
            ]
        probe_costs = [
            _PROBE_COST * _hamming_ball_size(len(self.bits), radius) for radius in radii
        ]
        return np.c_[np.zeros(len(bits)), np.cumsum(expected, axis=0).T + probe_costs]


def _split_bit_chunks(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _bits_to_int(bits: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))


def _build_partition_histograms(
    fingerprints: DataFrame, groups: list[list[int]]
) -> list[_BitPartition]:
    chunks = [chunk for group in groups for chunk in _split_bit_chunks(group)]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_values(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_bits_to_int(bits, chunk), minlength=num_bins)
                for chunk in chunks
            ]
        )

    histograms = iter(
        _aggregate_bit_counts(
            fingerprints, count_values, len(chunks) * num_bins
        ).reshape(len(chunks), num_bins)
    )
    return [
        _BitPartition(group, [next(histograms) for _ in _split_bit_chunks(group)])
        for group in groups
    ]


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming, with shape (partitions, fingerprints).

    ``costs[part][row, units]`` is the cost of the threshold ``units - 1``. Thresholds are valid when their
    units sum to the last column index, which is the distance plus one.
    """
    num_rows, num_options = costs[0].shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        splits = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(num_options)
        ]
        choices.append(np.stack([split.argmin(axis=1) for split in splits], axis=1))
        min_costs = np.stack([split.min(axis=1) for split in splits], axis=1)
    remaining = np.full(num_rows, num_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _build_bucket_entries(
    fingerprints: DataFrame, partitions: list[_BitPartition], distance: int
) -> DataFrame:
    """Emit rows for the buckets each fingerprint belongs to (``is_member``, one per partition) or probes."""
    ddl = "part int, signature long, fingerprint long, is_member boolean, is_probe boolean"
    schema = arrow_schema(ddl)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bits = batch["fingerprint"].to_numpy(), _unpack_bits(batch)
            thresholds = allocate_thresholds(
                [partition.costs(bits, distance) for partition in partitions]
            )
            for part, partition in enumerate(partitions):
                partition_mask = np.bitwise_or.reduce(
                    _hamming_ball_masks(partition.bits, 1)
                )
                for threshold in np.unique(thresholds[part]):
                    selected = values[thresholds[part] == threshold]
                    for flip_mask in _hamming_ball_masks(
                        partition.bits, max(threshold, 0)
                    ):
                        entry = (
                            part,
                            (selected & partition_mask) ^ flip_mask,
                            selected,
                            flip_mask == 0,
                            threshold >= 0,
                        )
                        yield record_batch(
                            [np.full(len(selected), value) for value in entry], schema
                        )

    return fingerprints.mapInArrow(generate_entries, ddl)


def _verify_buckets(entries: DataFrame, distance: int) -> DataFrame:
    fingerprint = F.col("fingerprint")
    role_lists = [
        F.collect_list(F.when(F.col(f"is_{role}"), fingerprint)).alias(role)
        for role in ("probe", "member")
    ]
    buckets = entries.groupBy("part", "signature").agg(
        F.count("*").alias("rows"), *role_lists
    )
    candidates = buckets.filter(
        (F.col("rows") > 1) & (F.size("probe") > 0) & (F.size("member") > 0)
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((2, 0), np.int64)]
            for probe_list, member_list in zip(batch["probe"], batch["member"]):
                probes = probe_list.values.to_numpy()[:, None]
                members = member_list.values.to_numpy()
                within_distance = (
                    np.bitwise_count((probes ^ members).view(np.uint64)) <= distance
                )
                probe_indices, member_indices = np.nonzero(
                    within_distance & (probes > members)
                )
                if len(probe_indices):
                    links.append(
                        _spanning_forest(
                            probes[probe_indices, 0], members[member_indices]
                        )
                    )
            yield pa.record_batch(
                list(np.concatenate(links, axis=1)), ["left", "right"]
            )

    return candidates.select("probe", "member").mapInArrow(
        verify_batches, "left long, right long"
    )


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of edges linking each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.r_[left, right], return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while np.any(roots[edges[0]] != roots[edges[1]]):
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return np.array([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _link_skewed_buckets(entries: DataFrame, distance: int) -> DataFrame:
    """Link probes and members using meet-in-the-middle instead of pairwise comparison.

    A probe and a member are within ``distance`` if their half-distance Hamming balls share a midpoint. All
    probes and members sharing a midpoint are connected, so each is linked to the smallest of them. The rows
    per midpoint are bounded by the size of its Hamming ball, regardless of bucket size.
    """
    roles = entries.groupBy("fingerprint").agg(
        *[F.max(role).alias(role) for role in ("is_member", "is_probe")]
    )
    expanded = roles.withColumn(
        "flips",
        F.explode(F.lit(_hamming_ball_masks(range(BITS), distance - distance // 2))),
    )
    expanded = expanded.withColumn(
        "is_member", F.col("is_member") & (F.bit_count("flips") <= distance // 2)
    )
    midpoints = (
        expanded.filter(F.col("is_member") | F.col("is_probe"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flips")))
        .agg(
            F.collect_list("fingerprint").alias("met"),
            (F.max("is_member") & F.max("is_probe")).alias("both"),
        )
    )
    links = midpoints.filter("both").select(
        F.array_min("met").alias("left"), F.explode("met").alias("right")
    )
    return links.filter(F.col("left") != F.col("right"))
