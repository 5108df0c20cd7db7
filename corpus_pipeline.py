"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its result is written as Parquet to the shared checkpoint
directory and read back as the next stage's ``docs``, so losing an executor recomputes at most part of one
stage. All stages but the last return rows of their input with the schema unchanged. Every stage accepts
an empty DataFrame.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm.exact_dedup import drop_exact_duplicates, without_whitespace
from kithgraph.llm.language import filter_by_language
from kithgraph.llm.mixing import apply_mix_plan
from kithgraph.llm.packing import assign_sequence_ids, stored_order
from kithgraph.llm.queries import (
    plan_curriculum,
    train_language_model,
    read_table,
    tokenize_into_pieces,
)
from kithgraph.llm.simhash import drop_near_duplicates
from kithgraph.llm.tasks import stage_with_shuffle_cleanup

# A document is assigned a language if at least half of its bytes are classified as that language.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on ``docs`` and drop unrecognized texts: junk, and null, empty or letterless texts.

    Texts are scored in full, without truncation. The filter ignores a row's own ``lang`` and id, null or not, so
    duplicate rows are kept or dropped together. A text split exactly 50/50 between two languages is kept.
    If no row has both a ``lang`` and a letter, a warning is issued and all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no language could be learned from the column lang; only letterless texts go",
            stacklevel=2,
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model, min_score=MIN_LANGUAGE_SCORE)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest id (nulls last).

    Texts are compared in full. Null, empty and blank texts are treated as equal. Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs, normalize=without_whitespace, prefer=F.length)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster.

    All shingles are hashed, regardless of text length. Null, empty and wordless texts form one cluster. Among
    identical rows or rows that tie on id, one is kept deterministically.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, in training order, breaking ties by id.

    A null source is treated as its own source. Null, empty and wordless texts are excluded, and long texts are
    never truncated. Duplicate rows count as separate documents.
    """
    return apply_mix_plan(docs, plan_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and rows with a null id, into sequences of token ``ids``.

    Sequences of each length follow the storage order of ``docs``, so there are no ties. A null or empty text yields
    one sequence containing only the end-of-document id. A long text is split into as many sequences as needed.
    """
    return assign_sequence_ids(tokenize_into_pieces(docs, order=stored_order()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table in ``sf_dir`` and return one row per training sequence."""
    docs = read_table(spark, sf_dir)
    previous_checkpoint = None
    for _, stage_fn in STAGES:
        checkpoint = stage_with_shuffle_cleanup(stage_fn(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
