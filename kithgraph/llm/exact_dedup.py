"""Exact duplicates: grouped by a 128-bit hash, and confirmed byte by byte. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import (
    WHITESPACE,
    join_documents_by_row_key,
    row_key,
    text_or_empty,
)
from kithgraph.plans.hot_keys import HotKeys, join_counted
from kithgraph.plans.scratch import materialize, stage

Transform = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def _md5(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Transform = lambda text: text,
    prefer: Transform = lambda text: F.lit(0),
    details: Mapping[str, Transform] | None = None,
    content_hash: Transform = _md5,
) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``details`` and ``row_key``.

    Rows form a group when ``normalize`` makes their texts identical. The row with the largest number
    ``prefer(text)`` stays, then the one with the smallest id. ``details`` are further result columns,
    computed from the normalized text.

    Only hashes are grouped at first. The texts behind a repeated hash are then read again and grouped by
    their bytes, so a collision cannot merge different texts. Both groupings are pre-aggregated, and very
    large groups are salted when they are joined back.

    A null text is empty, and a very long one is hashed and compared to its last byte. A null id loses against
    every other id. Repeated rows each count and each get a result row, and exactly one row of every group
    is ``kept``.
    """
    texts = documents.select(row_key(), text_or_empty().alias("text"))
    described = F.struct(
        F.lit(0),
        *[make(F.col("content")).alias(name) for name, make in (details or {}).items()],
    )

    def hashed(rows: DataFrame) -> DataFrame:
        contents = rows.withColumn("content", normalize(F.col("text")))
        return contents.withColumns(
            {"hash": content_hash(F.col("content")), "details": described}
        )

    hashes = materialize(hashed(texts).select("row_key", "hash", "details"))
    repeated = stage(
        hashes.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    alone = join_counted(
        hashes, repeated.rows, repeated.count, "hash", "left_anti"
    ).withColumns(
        {
            "keep_id": F.col("row_key.doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )

    suspects = join_counted(hashes, repeated.rows, repeated.count, "hash", "left_semi")
    keys = stage(suspects.select("row_key").distinct())
    reread = hashed(join_counted(texts, keys.rows, keys.count, "row_key", "left_semi"))
    confirmed = _group_by_bytes(
        reread.withColumn("preference", prefer(F.col("text"))).drop("text")
    )

    extras = [F.col("details")[name].alias(name) for name in details or {}]
    columns = ["row_key.doc_id", "keep_id", "group_size", "kept", *extras, "row_key"]
    return alone.select(columns).union(confirmed.select(columns))


def _group_by_bytes(suspects: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``. Stored serial numbers tell repeated rows apart."""
    numbered = stage(suspects.withColumn("serial", F.monotonically_increasing_id()))
    identifier = F.col("row_key.doc_id")
    standing = F.struct(
        -F.col("preference"), identifier.isNull(), identifier.alias("doc_id"), "serial"
    )
    groups = numbered.rows.groupBy("hash", "content").agg(
        F.min(standing).alias("best"), F.count("*").alias("group_size")
    )
    large_groups = HotKeys.find(numbered.rows, "hash", at_most=numbered.count)
    members = large_groups.join(
        numbered.rows,
        materialize(groups),
        ["hash", "content"],
        spread_by=F.col("serial"),
    )
    return members.withColumns(
        {
            "keep_id": F.col("best.doc_id"),
            "kept": F.col("serial") == F.col("best.serial"),
        }
    )


def drop_exact_duplicates(documents: DataFrame, **rules: Transform) -> DataFrame:
    """The rows that `exact_duplicates` keeps under the given ``rules``, with all their columns."""
    kept = find_exact_duplicates(documents, **rules).filter("kept").select("row_key")
    return join_documents_by_row_key(documents, kept).select("row.*")
