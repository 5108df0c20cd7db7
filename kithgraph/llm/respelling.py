"""Spelling normalization: replace variants with the canonical spellings found by `kithgraph.llm.spelling`."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import row_key
from kithgraph.llm.spelling import LATIN_LETTERS
from kithgraph.llm.tasks import stage_with_shuffle_cleanup
from kithgraph.plans.hot_keys import join_counted


def normalize_spelling(
    documents: DataFrame, groups: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each variant with its root. Return ``doc_id``, ``text`` and the replacement count ``n_respelled``.

    ``groups`` maps each ``word`` to its ``root``, as returned by `group_spellings`. Mappings with a null are ignored,
    and if a word has multiple roots, the first in code-point order is used. Words are maximal runs of ``letters``
    and are ASCII-lowercased for lookup. A root is capitalized or uppercased to match the word it replaces.
    All other text is unchanged.

    Null and empty texts are preserved, and long texts are never truncated. Ids may be null or duplicated,
    and every input row produces an output row. Other columns are not read.
    """
    mappings = groups.filter(F.col("word") != F.col("root"))
    variants = stage_with_shuffle_cleanup(
        mappings.groupBy("word").agg(F.min("root").alias("root"))
    )
    texts = documents.select(
        "doc_id", F.col("text").cast("string").alias("text")
    ).select(row_key(), "text")
    tokens = F.regexp_extract_all("text", F.lit(f"[{letters}]+|[^{letters}]+"), 0)
    token = F.col("piece")

    exploded = texts.select("row_key", F.posexplode(tokens).alias("place", "piece"))
    words = exploded.filter(token.rlike(f"^[{letters}]")).withColumn(
        "word", _ascii_lower(token)
    )
    matches = join_counted(words, variants.rows, variants.count, "word")
    edit = F.struct("place", _match_case(token, F.col("root")).alias("spelled"))
    edits = stage_with_shuffle_cleanup(
        matches.groupBy("row_key").agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    ).rows

    rewritten = F.array_join(
        F.zip_with(
            _index_edits_by_position(F.col("edits")),
            tokens,
            lambda new, old: F.coalesce(new, old),
        ),
        "",
    )
    return texts.join(edits, "row_key", "left").select(
        "row_key.doc_id",
        F.coalesce(rewritten, "text").alias("text"),
        F.zeroifnull(F.array_size("edits")).cast("long").alias("n_respelled"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _match_case(original: Column, word: Column) -> Column:
    capitalized = F.concat(
        _ascii_upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
    )
    is_uppercase = original.rlike(".[A-Z]") & ~original.rlike("[a-z]")
    return (
        F.when(is_uppercase, _ascii_upper(word))
        .when(original.rlike("^[A-Z]"), capitalized)
        .otherwise(word)
    )


def _index_edits_by_position(edits: Column) -> Column:
    """Expand sorted edits into a dense array with each ``spelled`` value at index ``place`` and nulls in between."""

    def pad_with_nulls(edit: Column, index: Column) -> Column:
        gap = edit["place"] - F.zeroifnull(F.get(edits, index - 1)["place"] + 1)
        return F.array_append(
            F.array_repeat(F.lit(None).cast("string"), gap), edit["spelled"]
        )

    return F.flatten(F.transform(edits, pad_with_nulls))
