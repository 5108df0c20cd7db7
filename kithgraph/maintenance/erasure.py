"""Erasure of closed accounts from every table that references them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.filesystem import HadoopPath
from kithgraph.maintenance.changes import latest_profile_changes
from kithgraph.operators.edges import LISTING, PAIR
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.scratch import Staged, stage
from kithgraph.sources.tables import write_table


def closed_accounts(profile_changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each user whose latest valid profile change is a delete."""
    return (
        latest_profile_changes(profile_changes)
        .filter(~F.col("present"))
        .select("user_id")
    )


def erase_accounts(
    accounts: DataFrame,
    user_profiles: DataFrame,
    friend_edges: DataFrame,
    pair_requests: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write copies of the three tables, excluding rows that reference any of the ``accounts``.

    Each copy is read back and verified. An audit table is then written and returned, with one row per
    account counting the stored rows that referenced it. The input tables are not modified.
    """
    HadoopPath(accounts.sparkSession, output_dir).require_absent()
    closed_ids = stage(accounts.select("user_id").distinct())
    tables = {
        "user_profiles": (user_profiles, ["user_id"]),
        "friend_edges": (friend_edges, LISTING),
        "pair_requests": (pair_requests, PAIR),
    }
    for name, (df, id_columns) in tables.items():
        cleaned_df = write_table(
            _drop_closed_accounts(df, id_columns, closed_ids),
            f"{output_dir}/{name}.parquet",
        )
        referenced_ids = cleaned_df.select(
            F.explode(F.array(*id_columns)).alias("user_id")
        )
        if _join_closed_accounts(
            referenced_ids, "user_id", closed_ids, "left_semi"
        ).count():
            raise RuntimeError(f"closed accounts remain in the cleaned copy of {name}")
    return write_table(
        _build_erasure_audit(closed_ids, user_profiles, friend_edges, pair_requests),
        f"{output_dir}/erased_accounts.parquet",
    )


def _join_closed_accounts(
    df: DataFrame, join_key: str, closed_ids: Staged, how: str
) -> DataFrame:
    """Join to closed accounts, salting hot keys by input partition because raw rows may be exact duplicates."""
    return join_counted(
        df,
        closed_ids.rows.toDF(join_key),
        closed_ids.count,
        join_key,
        how,
        spread_by=F.spark_partition_id(),
    )


def _drop_closed_accounts(
    df: DataFrame, id_columns: Sequence[str], closed_ids: Staged
) -> DataFrame:
    filtered_df = df
    for column in id_columns:
        filtered_df = _join_closed_accounts(
            filtered_df, column, closed_ids, "left_anti"
        )
    return filtered_df.select(df.columns)


def _build_erasure_audit(
    closed_ids: Staged,
    user_profiles: DataFrame,
    friend_edges: DataFrame,
    pair_requests: DataFrame,
) -> DataFrame:
    def select_non_self_targets(
        df: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        return df.filter(~F.col(source_col).eqNullSafe(F.col(target_col))).select(
            target_col
        )

    references = {
        "profile_rows": user_profiles.select("user_id"),
        "own_entries": friend_edges.select("user_id"),
        "foreign_entries": select_non_self_targets(friend_edges, *LISTING),
        "request_rows": pair_requests.select("user_a").union(
            select_non_self_targets(pair_requests, *PAIR)
        ),
    }
    tagged_ids = closed_ids.rows.withColumn("kind", F.lit(None).cast("string"))
    for kind, ids in references.items():
        tagged_ids = tagged_ids.union(ids.withColumn("kind", F.lit(kind)))
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in references]
    return (
        _join_closed_accounts(tagged_ids, "user_id", closed_ids, "left_semi")
        .groupBy("user_id")
        .agg(*counts)
    )
