"""Spelling variant detection: find words at edit distance 1 from a much more frequent word.

Two words that differ by one edit share the prefix before the edit and the suffix after it. The vocabulary is
therefore grouped into *blocks* of words that match outside a segment of positions, and each block gets a
bit-sliced position index. A segment starts as half a word and is bisected while its block is too large,
so a prefix or suffix shared by a third of all words only costs extra bisections.

The blocking key is the ``size`` of the block's shorter words, the segment from ``start`` to ``end`` in them, and the
letters ``outside`` it. The block's other words are one letter longer. A pair belongs only to the block whose segment
contains its first difference, so neighbors are counted without materializing or deduplicating pairs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import doc_id, text_or_empty
from kithgraph.llm.position_index import find_one_edit_pairs
from kithgraph.llm.tasks import (
    arrow_schema,
    group_start_indices,
    stage_with_shuffle_cleanup,
    align_batches_to_groups,
)
from kithgraph.plans.hot_keys import HotKeys, join_counted
from kithgraph.plans.scratch import materialize
from kithgraph.plans.union import union_all

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
_SHAPE_COLUMNS = ["size", "start", "end"]
_BLOCKING_KEYS = [*_SHAPE_COLUMNS, "outside"]
_NEIGHBOR_STATS_SCHEMA = "word string, n_near long, best string, best_n long"
# When sizing a block, a very long word counts as one extra word per this many letters.
_LETTERS_PER_WORD = 4_096


def extract_words(documents: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every maximal run of ``letters``, a character class.

    Long texts are never truncated. Null and empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return documents.select(
        doc_id(),
        F.explode(F.regexp_extract_all(lowercased, F.lit(f"[{letters}]+"), 0)).alias(
            "word"
        ),
    )


def count_words(words: DataFrame, min_length: int = 1, min_count: int = 1) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` rows."""
    word_counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return word_counts.filter(F.col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame, dominance: float = 2, block_words: int = 2_048
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    Neighbors differ by exactly one inserted, deleted or substituted code point, and ``n_near`` counts them.
    A word's form is its most frequent neighbor, with ties broken by code-point order, provided it is at least
    ``dominance`` times as frequent; ``form_n`` is its count. Otherwise both are null. The root is the end of
    the chain of forms, or the word itself if it has no form.

    Words of any length and script are compared in full. Rows with a null or empty word, or without a positive
    count, are dropped. Counts of duplicate words are summed. ``block_words`` does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1, or forms could lead in a circle, but it is {dominance}"
        )
    valid_words = vocabulary.filter((F.length("word") > 0) & (F.col("n") > 0))
    words = stage_with_shuffle_cleanup(
        valid_words.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    ).rows

    top_neighbor = F.min(
        F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best", "best_n"))
    ).alias("top")
    by_word = union_all(words, _tally(_blocks(words, block_words))).groupBy("word")
    neighbor_stats = by_word.agg(
        F.max("n").alias("n"),
        F.zeroifnull(F.sum("n_near")).alias("n_near"),
        top_neighbor,
    )
    form = F.when(F.col("top.best_n") >= dominance * F.col("n"), F.col("top"))
    word_forms = stage_with_shuffle_cleanup(
        neighbor_stats.select(
            "word",
            "n",
            "n_near",
            form["best"].alias("form"),
            form["best_n"].alias("form_n"),
        )
    ).rows
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to its blocks. A one-letter segment cannot be split, but the alphabet bounds its block size."""
    length, size = F.length("word"), F.col("size")
    with_sizes = words.withColumn("size", F.explode(F.array(length, length - 1)))
    rows = _bisect_segments(with_sizes.withColumns({"start": F.lit(0), "end": size}))
    finished = []
    while True:
        block_sizes = rows.groupBy(_BLOCKING_KEYS).agg(
            F.sum(1 + F.floor(size / _LETTERS_PER_WORD)).alias("load")
        )
        oversized = stage_with_shuffle_cleanup(
            block_sizes.filter(
                (F.col("load") > block_words) & (F.col("end") - F.col("start") > 1)
            ).select(_BLOCKING_KEYS)
        )
        if not oversized.count:
            return union_all(*finished, rows)
        finished.append(
            join_counted(
                rows, oversized.rows, oversized.count, _BLOCKING_KEYS, "left_anti"
            )
        )
        rows = _bisect_segments(
            materialize(
                join_counted(
                    rows, oversized.rows, oversized.count, _BLOCKING_KEYS, "left_semi"
                )
            )
        )


def _bisect_segments(blocks: DataFrame) -> DataFrame:
    """Split each segment of two or more letters in half.

    A one-letter segment spans two letters in the longer words, so its block could be quadratic in the alphabet size.
    Such a block is subdivided by the letter that a shorter and a longer word must share, and the shorter words are
    compared with each other in a separate block.
    """
    size, start, end = map(F.col, _SHAPE_COLUMNS)
    middle = F.shiftright(start + end, 1)

    def build_segments(*bounds: Column) -> Column:
        return F.array(
            *[
                F.struct(lower.alias("start"), upper.alias("end"))
                for lower, upper in pairwise(bounds)
            ]
        )

    segments = F.when(end - start > 1, build_segments(start, middle, end)).otherwise(
        build_segments(start, end)
    )
    first, second = (F.substr("word", start + offset, F.lit(1)) for offset in (1, 2))
    shared_letters = F.array_distinct(
        F.array(first, F.when(F.length("word") > size, second).otherwise(""))
    )
    return (
        blocks.select("word", "n", size, F.inline(segments))
        .withColumn(
            "outside",
            F.explode(F.when(end - start == 1, shared_letters).otherwise(F.lit([""]))),
        )
        .withColumn(
            "outside",
            F.concat(F.left("word", start), F.right("word", size - end), "outside"),
        )
    )


def _tally(blocks: DataFrame) -> DataFrame:
    """Compute each word's neighbor count and ``best`` neighbor per block. The best is the first in block sort order."""
    schema = arrow_schema(_NEIGHBOR_STATS_SCHEMA)

    def compute_neighbor_stats(rows: pa.RecordBatch) -> pa.RecordBatch:
        size, start, end = (rows[name][0].as_py() for name in _SHAPE_COLUMNS)
        segments = pc.utf8_slice_codeunits(rows["word"], start, end + 1).to_numpy(
            zero_copy_only=False
        )
        code_points = (
            segments.astype(f"U{end + 1 - start}")
            .view(np.uint32)
            .reshape(len(rows), -1)
        )
        is_longer = pc.utf8_length(rows["word"]).to_numpy() > size
        counts = np.zeros(len(rows), np.int64)
        best = np.full(len(rows), len(rows))
        for words, neighbors in find_one_edit_pairs(
            code_points, is_longer, group_start_indices(rows, ["outside"]), end == size
        ):
            needs_reverse = is_longer[neighbors]
            words, neighbors = np.append(words, neighbors[needs_reverse]), np.append(
                neighbors, words[needs_reverse]
            )
            counts += np.bincount(words, minlength=len(rows))
            np.minimum.at(best, words, neighbors)
        matched = np.flatnonzero(counts)
        columns = [
            rows["word"].take(matched),
            counts[matched],
            *rows.select(["word", "n"]).take(best[matched]).columns,
        ]
        return pa.record_batch(columns, schema=schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _BLOCKING_KEYS):
            sizes = np.diff(
                group_start_indices(batch, _BLOCKING_KEYS), append=len(batch)
            )
            non_singletons = batch.filter(np.repeat(sizes > 1, sizes))
            for start, end in pairwise(
                [
                    *group_start_indices(non_singletons, _SHAPE_COLUMNS),
                    len(non_singletons),
                ]
            ):
                yield compute_neighbor_stats(non_singletons.slice(start, end - start))

    return (
        blocks.repartition(*_BLOCKING_KEYS)
        .sortWithinPartitions(*_BLOCKING_KEYS, F.desc("n"), "word")
        .mapInArrow(process_partition, _NEIGHBOR_STATS_SCHEMA)
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the distance each iteration."""
    links = stage_with_shuffle_cleanup(
        word_forms.select("word", F.col("form").alias("root")).dropna()
    )
    while True:
        parents = links.rows.select("word", "root")
        grandparents = links.rows.select("word", "root").toDF("root", "further")
        joined = HotKeys.find(parents, "root", at_most=links.count).join(
            parents, grandparents, "root", "left"
        )
        updated = joined.withColumn("root", F.coalesce("further", "root"))
        links = links.replaced_by(updated, moved=F.count("further"))
        if not links.metrics["moved"]:
            return links.rows.select("word", "root")
