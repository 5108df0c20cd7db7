"""Document helpers shared by all operators: word tokenization, row keys and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.plans.hot_keys import HotKeys, join_counted
from kithgraph.plans.ranking import top_per_group
from kithgraph.plans.scratch import materialize, stage

# Word delimiters, matching those used by `bytes.split`.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return text_or_empty().cast("binary").alias("text")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a key from a row's id and content hash, since ids may be null or duplicated. Identical rows share a key."""
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    content_hash = F.xxhash64(text_or_empty(), F.isnull("text"), metadata_json)
    # Cast to the type the key has once stored. Joining on mismatched types would add a shuffle.
    return (
        F.struct(doc_id(), content_hash)
        .cast("struct<doc_id: bigint, content: bigint>")
        .alias("row_key")
    )


def join_documents_by_row_key(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Join each ``selected`` row to its document on ``row_key``, adding the document as the struct ``row``.

    Selection runs on narrow tables, so this is the only shuffle of the document text.
    """
    staged = stage(selected)
    keyed_documents = documents.select(
        row_key(), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    return HotKeys.find(staged.rows, "row_key", at_most=staged.count).join(
        staged.rows, keyed_documents, "row_key"
    )


def sample_per_label(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct, untruncated ``text`` values per non-null ``label``, with their random ``draw``.

    The sample depends only on the texts, not on ids, order or partitioning. Per-label counts are used to
    prefilter the rows, so little more than the sample itself is shuffled.
    """
    texts = labelled.filter(F.col("label").isNotNull()).select("label", text_bytes())
    texts = texts.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    )
    fractions = stage(
        texts.groupBy("label").agg(
            (1.25 * limit / F.approx_count_distinct("draw")).alias("share")
        )
    )
    candidates = join_counted(texts, fractions.rows, fractions.count, "label").filter(
        F.col("draw") < F.col("share")
    )
    return materialize(
        top_per_group(
            candidates.drop("share").distinct(), ["label"], ["draw"], limit
        ).drop("position")
    )
