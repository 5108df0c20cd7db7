"""Detect near-duplicate accounts without an all-pairs comparison.

Both searches use prefix filtering (Bayardo et al., WWW 2007; Xiao et al., WWW 2008). When every list is
sorted by ascending id frequency, two lists with enough overlap must share an id in their prefixes.
Candidate pairs are generated from prefix ids only, so ids that appear in nearly every list generate none.
Each candidate is then verified against the full lists.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.edges import (
    LISTING,
    PAIR,
    canonical_pairs,
    listed_others,
    requested_users,
)
from kithgraph.operators.list_index import ListIndex
from kithgraph.operators.network import Network
from kithgraph.plans.hot_keys import HotKeys, join_counted, tiled_join
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize, stage


def similar_lists(
    network: Network, min_similarity: float = 0.8, min_size: int = 5
) -> DataFrame:
    """Return all pairs whose lists meet the Jaccard threshold and each contain at least ``min_size`` other users."""
    threshold = Fraction(str(min_similarity)).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    # If an id is the first that two lists share, its ``reach`` is an upper bound on their overlap.
    size, max_overlap = F.col("size"), F.col("reach")
    prefixes = stage(
        _order_ids_by_frequency(network, min_size).filter(
            meets_threshold(max_overlap, size, max_overlap)
        )
    )
    frequencies = (
        prefixes.rows.groupBy("friend_id")
        .agg(F.count("*").alias("listers"))
        .filter(F.col("listers") > 1)
    )
    hot_keys = HotKeys.find(prefixes.rows, "friend_id", at_most=prefixes.count)
    probe_prefixes = materialize(hot_keys.join(prefixes.rows, frequencies, "friend_id"))
    # The shorter list of a pair can have fewer unmatched ids, so a shorter prefix is sufficient.
    index_prefixes = probe_prefixes.filter(meets_threshold(max_overlap, size, size))
    right_df = index_prefixes.withColumnsRenamed(
        {"user_id": "other_id", "size": "other_size", "reach": "other_reach"}
    )
    candidates = (
        tiled_join(probe_prefixes, right_df, ["friend_id"], "listers")
        .filter(F.struct("other_size", "other_id") < F.struct("size", "user_id"))
        .filter(
            meets_threshold(
                F.least(max_overlap, "other_reach"), size, F.col("other_size")
            )
        )
    )

    counts = _count_shared(
        network.links, canonical_pairs(candidates, "user_id", "other_id")
    )
    overlap = F.col("shared_count")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    similarity = (overlap / (size_a + size_b - overlap)).alias("similarity")
    return counts.filter(meets_threshold(overlap, size_a, size_b)).select(
        *PAIR, overlap, similarity
    )


def _order_ids_by_frequency(network: Network, min_size: int) -> DataFrame:
    """Return entries whose id is in multiple lists, with list ``size`` and rarest-first suffix length (``reach``)."""
    sizes = network.degrees.select(
        "user_id", F.col("lists_count").alias("size")
    ).filter(F.col("size") >= min_size)
    in_degrees = network.degrees.select("user_id", "listed_by_count")
    with_in_degree = network.hubs.attach(
        network.links.select(LISTING), in_degrees, "friend_id"
    )
    edges = network.hubs.join(with_in_degree, sizes, "user_id")
    ranked = (
        OrderedGroups.of(
            edges, ["user_id"], ["listed_by_count", "friend_id"], network.hubs
        )
        .numbered("rank")
        .rows
    )
    max_overlap = (F.col("size") - F.col("rank") + 1).alias("reach")
    return ranked.filter(F.col("listed_by_count") > 1).select(
        "friend_id", "user_id", "size", max_overlap
    )


def _count_shared(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute exact list sizes and ``shared_count`` for distinct candidate pairs, indexing only their lists."""
    pairs = materialize(candidates)
    users, hot_keys = requested_users(pairs)
    candidate_edges = join_counted(
        edges.select(LISTING), users.rows, users.count, "user_id", "left_semi"
    )
    return (
        ListIndex.build(materialize(candidate_edges)).overlap(pairs, hot_keys).counts()
    )


def duplicate_accounts(network: Network, profiles: DataFrame) -> DataFrame:
    """Return pairs of accounts with the same names and birth date whose lists share at least two ids.

    Names are trimmed and compared case-insensitively, and empty names never match. Accounts are never
    paired on name and birth date alone, because millions of them can share a placeholder identity.
    """
    edges = stage(
        network.hubs.join(
            listed_others(network.edges),
            _match_name_and_birth_date(profiles),
            "user_id",
        )
    )
    join_keys = ["identity", "friend_id"]
    hot_keys = HotKeys.find(edges.rows, *join_keys, at_most=edges.count)

    # Prefix filter: accounts that share two ids must share one that is not the most frequent id of either.
    frequencies = (
        edges.rows.groupBy(join_keys)
        .agg(F.count("*").alias("listers"))
        .filter(F.col("listers") > 1)
    )
    shared = materialize(hot_keys.join(edges.rows, frequencies, join_keys))
    top_ids = shared.groupBy("user_id").agg(
        F.max_by("friend_id", F.struct("listers", "friend_id")).alias("friend_id")
    )
    prefixes = shared.join(top_ids, LISTING, "left_anti")
    right_df = prefixes.select(*join_keys, "listers", F.col("user_id").alias("user_b"))
    matches = tiled_join(
        prefixes.withColumnRenamed("user_id", "user_a"), right_df, join_keys, "listers"
    )
    candidates = (
        matches.filter(F.col("user_a") < F.col("user_b"))
        .select(*PAIR, "birth_date")
        .distinct()
    )

    counts = _count_shared(shared, candidates)
    return counts.filter(F.col("shared_count") >= 2).select(
        *PAIR, "birth_date", "shared_count"
    )


def _lower_case(name: Column) -> Column:
    """Lowercase using Unicode rules. Without an explicit collation, Spark would use each executor's locale."""
    return F.collate(F.lower(F.collate(name, "UNICODE")), "UTF8_BINARY")


def _match_name_and_birth_date(profiles: DataFrame) -> DataFrame:
    """Return users whose names and birth date match another user's. ``identity`` is the smallest id in each group."""
    match_keys = ["first_name", "last_name", "birth_date"]
    normalized_names = {
        name: F.nullif(_lower_case(F.trim(name)), F.lit(""))
        for name in ("first_name", "last_name")
    }
    users = stage(
        profiles.select("user_id", *match_keys).withColumns(normalized_names).dropna()
    )
    identities = users.rows.groupBy(match_keys).agg(
        F.min("user_id").alias("identity"), F.count("*").alias("accounts")
    )
    hot_keys = HotKeys.find(users.rows, *match_keys, at_most=users.count)
    matched_users = hot_keys.join(
        users.rows, identities.filter(F.col("accounts") > 1), match_keys
    )
    return matched_users.select("user_id", "identity", "birth_date")
