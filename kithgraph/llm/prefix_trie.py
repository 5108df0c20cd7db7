"""Build a prefix trie of conversations to find shared leading turns and count the words saved by deduplicating them.

Turns are identified by a 128-bit truncated SHA-256 of their role and text, so no text is shuffled. Conversations
are sorted by those digests, adjacent ones are compared, and `kithgraph.llm.lcp_forest` derives the nodes.
Sorting avoids skew by spreading a very common prefix or conversation over many tasks, and the number of turns
per row is bounded regardless of conversation length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import WORD_PATTERN, text_or_empty
from kithgraph.llm.lcp_forest import build_forest
from kithgraph.llm.tasks import stage_with_shuffle_cleanup
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import Staged
from kithgraph.plans.union import union_all

_DIGEST_BYTES = 16


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    ``nodes`` is keyed by ``conv_id`` (the smallest member) and ``depth`` (the number of turns). It references the
    parent by ``parent_conv_id``, null for the root, and has the counts ``n_convs`` (members), ``n_children`` and
    ``n_leaves``. ``saved_tokens`` is the number of words saved by storing each turn in the subtree once.

    ``ends`` maps each conversation's id (``member_id``) to the ``conv_id`` and ``depth`` of its terminal node.
    ``digests`` has the ``digest`` of each conversation's turn at each ``depth``, which `with_turns` uses as a join key.
    """

    nodes: DataFrame
    ends: DataFrame
    digests: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    range_size: int = 20_000,
    segment_turns: int = 1_024,
) -> PrefixTrie:
    """Build the trie from ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ``conv_id`` values. Those without turns belong only to the root.
    A task merges ``range_size`` conversations, and a row holds ``segment_turns`` turns; neither affects the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A duplicate row counts as another turn.
    A null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are dropped.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    if min(range_size, segment_turns) < 2:
        raise ValueError("range_size and segment_turns must be at least 2")
    steps, hot_keys = _build_steps(turns, conversations)
    ordered = (
        OrderedGroups.whole(_build_sort_keys(steps, segment_turns), ["key", "conv_id"])
        .numbered("place")
        .rows
    )
    ranked_steps = hot_keys.join(
        steps.rows,
        ordered.select("conv_id", (F.col("place") - 1).alias("place")),
        "conv_id",
    )
    forest = build_forest(
        stage_with_shuffle_cleanup(_compute_adjacent_lcp(ranked_steps)), range_size
    )
    nodes = _expand_branches(forest.branches, steps.rows, segment_turns)
    digests = steps.rows.select("conv_id", "depth", "digest")
    return PrefixTrie(nodes, forest.ends.toDF("member_id", "conv_id", "depth"), digests)


def with_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Join each node of the trie built from ``turns`` to the ``role`` and ``text`` of its last turn.

    Together with the trie's ``ends``, the result holds all conversations with each shared prefix stored once:
    following parents from a conversation's terminal node gives its turns in reverse. Texts are not truncated,
    and a null role or text becomes an empty string. Only the root has null for both.
    """
    join_keys = ["conv_id", "digest"]
    nodes = stage_with_shuffle_cleanup(
        trie.nodes.join(trie.digests, ["conv_id", "depth"])
    )
    hot_keys = HotKeys.find(nodes.rows, *join_keys, at_most=nodes.count)
    joined = hot_keys.join(
        nodes.rows,
        _with_turn_digests(turns).drop("turn").dropDuplicates(join_keys),
        join_keys,
        "left",
    )
    return joined.select(*trie.nodes.columns, "role", "text")


def _with_turn_digests(turns: DataFrame) -> DataFrame:
    """Fill null roles and texts with empty strings, add a ``digest`` of both, and drop rows with a null ``conv_id``."""
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = text_or_empty()
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    digest = F.unhex(F.substring(F.sha2(content, 256), 1, 2 * _DIGEST_BYTES))
    normalized = turns.select(F.col("conv_id").cast("long"), "turn", role, text, digest)
    return normalized.toDF("conv_id", "turn", "role", "text", "digest").dropna(
        subset=["conv_id"]
    )


def _build_steps(
    turns: DataFrame, conversations: DataFrame | None
) -> tuple[Staged, HotKeys]:
    """Compute each turn's ``depth``, ``digest``, ``words`` and ``words_before``, plus an empty root step at depth 0."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("words")
    hashed_turns = stage_with_shuffle_cleanup(
        _with_turn_digests(turns).select("conv_id", "turn", "digest", word_count)
    )

    hot_keys = HotKeys.find(hashed_turns.rows, "conv_id", at_most=hashed_turns.count)
    # Add a tiebreaker so both scans order duplicate rows the same way and a slice boundary can fall between them.
    with_tiebreaker = hashed_turns.rows.withColumn(
        "serial", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    ordered = OrderedGroups.of(
        with_tiebreaker, ["conv_id"], ["turn", "digest", "serial"], hot_keys
    )
    numbered = (
        ordered.numbered("depth")
        .running_total("words_before", F.col("words"))
        .rows.drop("turn", "serial")
    )

    conv_id_dfs = [
        df.select(conv_id)
        for df in (hashed_turns.rows, conversations)
        if df is not None
    ]
    root_values = {name: F.lit(0) for name in ("depth", "words", "words_before")} | {
        "digest": F.lit(bytes(_DIGEST_BYTES))
    }
    root_steps = union_all(*conv_id_dfs).dropna().distinct().withColumns(root_values)
    steps = union_all(
        numbered.withColumn("words_before", F.col("words_before") - F.col("words")),
        root_steps,
    )
    return (
        stage_with_shuffle_cleanup(steps, deepest=F.zeroifnull(F.max("depth"))),
        hot_keys,
    )


def _segment_index(depth: Column, segment_turns: int) -> Column:
    return F.floor(depth / segment_turns)


def _build_sort_keys(steps: Staged, segment_turns: int) -> DataFrame:
    """Build a bounded-length ``key`` per conversation that sorts in the same order as its digest sequence.

    If any conversation is too long, each segment of turns is replaced by its rank among all segments.
    """
    ordered_digests = F.sort_array(F.collect_list(F.struct("depth", "digest")))[
        "digest"
    ]
    key = F.unhex(F.array_join(F.transform(ordered_digests, F.hex), "")).alias("key")
    symbols = steps.rows
    max_depth = steps.metrics["deepest"]
    while max_depth >= segment_turns:
        segment = _segment_index(F.col("depth"), segment_turns).alias("segment")
        segments = stage_with_shuffle_cleanup(
            symbols.groupBy("conv_id", segment).agg(key)
        )
        ranks = (
            OrderedGroups.whole(segments.rows.select("key").distinct(), ["key"])
            .numbered("rank")
            .rows
        )
        ranked = HotKeys.find(segments.rows, "key", at_most=segments.count).join(
            segments.rows, ranks, "key"
        )
        symbols = ranked.select(
            "conv_id", "segment", F.unhex(F.lpad(F.hex("rank"), 16, "0"))
        )
        symbols = symbols.toDF("conv_id", "depth", "digest")
        max_depth = max_depth // segment_turns
    return stage_with_shuffle_cleanup(symbols.groupBy("conv_id").agg(key)).rows


def _compute_adjacent_lcp(ranked_steps: DataFrame) -> DataFrame:
    """Compute each conversation's longest common prefix (LCP) with the previous one, in turns and in words."""
    previous = ranked_steps.select(
        (F.col("place") + 1).alias("place"),
        "depth",
        "digest",
        F.lit(True).alias("is_shared"),
    )
    is_shared = F.col("is_shared").isNotNull()
    depth = F.col("depth")
    words_before = F.col("words_before")
    return (
        ranked_steps.join(previous, ["place", "depth", "digest"], "left")
        .groupBy("place", F.col("conv_id").alias("id"))
        .agg(
            F.max(depth).alias("length"),
            F.coalesce(F.min(F.when(~is_shared, depth - 1)), F.max(depth)).alias("lcp"),
            F.coalesce(F.min(F.when(~is_shared, words_before)), F.sum("words")).alias(
                "lcp_words"
            ),
        )
    )


def _expand_branches(
    branches: DataFrame, steps: DataFrame, segment_turns: int
) -> DataFrame:
    """Expand the compressed path from each branch to its parent into nodes, using its smallest member's steps."""
    branches = branches.withColumnsRenamed({"first": "conv_id", "depth": "bottom"})
    depth = F.col("depth")
    start_depth = F.col("parent_depth") + 1
    end_depth = F.col("bottom")
    segments = F.sequence(
        _segment_index(start_depth, segment_turns),
        _segment_index(end_depth, segment_turns),
    )
    exploded = branches.withColumn("segment", F.explode(segments))
    nodes = steps.withColumn("segment", _segment_index(depth, segment_turns)).join(
        exploded, ["conv_id", "segment"]
    )
    return nodes.filter(depth.between(start_depth, end_depth)).select(
        "conv_id",
        depth,
        F.when(depth == start_depth, F.col("parent_first"))
        .otherwise(F.col("conv_id"))
        .alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.when(depth == end_depth, F.col("children")).otherwise(1).alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"),
        # Every edge in the subtree also counts the words of ancestor nodes, so subtract those.
        (F.col("shared_words") - (F.col("members") - 1) * F.col("words_before")).alias(
            "saved_tokens"
        ),
    )
