"""Substring deduplication: remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Texts are split into overlapping blocks so that every window of
``min_words`` words is fully contained in exactly one block. There are then three phases:

1. *Index.* Window fingerprints identify the earlier blocks that are candidate references for each block.
   Parsing against any other block could not add a span, so the work stays linear.
2. *Parse.* Each reference block gets a suffix array, and its target blocks (its *readers*) are factorized greedily
   against it (Kuruppu et al., SPIRE 2010). This compares the words themselves, never fingerprints.
3. *Remove.* Factors of at least ``min_words`` words are merged into spans and removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import doc_id, text_bytes
from kithgraph.llm.tasks import (
    arrow_schema,
    map_slices,
    group_indices_by_value,
    offsets_within_runs,
    record_batch,
    run_start_indices,
    stage_with_shuffle_cleanup,
)
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import Staged, materialize

# Approximate amount of text per index shard. Each shard is resolved in a single task's memory.
_SHARD_TEXT_BYTES = 8 << 20
# Maximum number of buckets per task, so that each entry holds many windows regardless of corpus size.
_FAN_OUT = 4096
_ENTRIES = "shard long, fingerprints binary, routed binary, links binary"
# A reference block is replicated once per this many readers, to spread hot blocks across tasks.
_READERS_PER_COPY = 64
_UNKNOWN_WORD = "\0"
_ODD_MIXER = 0x2545F4914F6CDD1D
_LINK = ["doc_id", "block", "reference_id", "reference_block"]


class ReferenceBlock:
    """A suffix array over a sequence of words. Each distinct word is encoded as one character."""

    def __init__(self, words: Sequence[bytes]):
        self._alphabet = {
            word: chr(code) for code, word in enumerate(dict.fromkeys(words), start=1)
        }
        encoded = self._spell(words)
        self._suffixes = sorted([encoded[start:] for start in range(len(encoded))])

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join(map(self._alphabet.get, words, repeat(_UNKNOWN_WORD)))

    def _longest_match(self, rest: str) -> int:
        index = bisect_left(self._suffixes, rest)
        return max(
            len(commonprefix([rest, suffix]))
            for suffix in self._suffixes[max(index - 1, 0) : index + 1]
        )

    def long_factors(
        self, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for greedy factors that together cover every window shared with this block.

        A plain greedy parse would miss a window that crosses the boundary between two factors, so after each
        factor, parsing resumes at the first window that the factor does not fully contain.
        """
        for segment in re.finditer(
            f"[^{_UNKNOWN_WORD}]{{{min_words},}}", self._spell(words)
        ):
            start = segment.start()
            while start + min_words <= segment.end():
                length = self._longest_match(segment.string[start : segment.end()])
                if length >= min_words:
                    yield start, start + length
                start += max(length - min_words + 1, 1)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, block_windows: int = 512
) -> DataFrame:
    """Remove duplicate passages. Return ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` and ``kept_text``.

    A word is removed if it is in a window of ``min_words`` words that also occurs in the original text of a document
    with a smaller id. Spans are end-exclusive word offsets. The remaining words are joined with single spaces.
    ``block_windows`` only affects how the work is partitioned. There are no false positives; a duplicate can
    be missed only if two different windows in the same index shard have a 64-bit fingerprint collision.

    Null text is treated as empty, and long texts are processed in full, block by block. Duplicates within a
    document, or between rows with the same id, are kept. A row with a null id is never compared with any
    other row. Every input row produces an output row, including duplicate rows.
    """
    if min_words < 1 or block_windows < 1:
        raise ValueError("min_words and block_windows must be positive")
    texts = documents.select(
        doc_id(), F.xxhash64("text").alias("version"), text_bytes()
    )
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    candidates = stage_with_shuffle_cleanup(
        _find_candidate_blocks(texts_with_id.drop("version"), min_words, block_windows)
    )
    factors = stage_with_shuffle_cleanup(
        _factorize_documents(
            candidates,
            _blocks(texts_with_id, min_words, block_windows),
            min_words,
            block_windows,
        )
    )
    candidates.release()
    return _remove_spans(texts.join(factors.rows, ["doc_id", "version"], "left"))


def _window_fingerprints(
    texts: Iterable[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit fingerprints per window, as two rows, and the window count of each text."""
    digests = [b"".join(map(xxhash.xxh3_128_digest, text.split())) for text in texts]
    word_counts = np.array([len(digest) // 16 for digest in digests])
    word_hashes = np.frombuffer(
        b"".join(digests) + bytes(16 * width), np.uint64
    ).reshape(-1, 2)
    sums = np.zeros((len(word_hashes) - width, 2), np.uint64)
    for offset in range(width):
        sums += word_hashes[offset : offset + len(sums)] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", offset) | 1
        )
    window_counts = np.maximum(word_counts - width + 1, 0)
    return (
        sums[
            offsets_within_runs(word_counts) < np.repeat(window_counts, word_counts)
        ].T,
        window_counts,
    )


def _link_to_earliest(
    fingerprints: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the earliest document with each fingerprint. ``locations`` has a row of ids and a row of block numbers.

    Returns the indices of windows with no match in an earlier document, deduplicated per block, and links for all
    other windows as rows of ``doc_id``, ``block``, ``reference_id`` and ``reference_block``.
    """
    by_doc_id = np.argsort(locations[0], kind="stable")
    order = np.argsort(fingerprints[by_doc_id])
    starts = run_start_indices(fingerprints[by_doc_id[order]])
    earliest = by_doc_id[np.minimum.reduceat(order, starts)]
    origins = np.empty_like(order)
    origins[by_doc_id[order]] = np.repeat(earliest, np.diff(starts, append=len(order)))

    is_later = locations[0] > locations[0, origins]
    links = np.r_[locations[:, is_later], locations[:, origins[is_later]]]
    is_new = np.diff(links, prepend=links[:, :1] - 1).any(axis=0)
    same_doc_repeats = np.flatnonzero(
        ~is_later & (locations[1] != locations[1, origins])
    )
    _, unique_indices = np.unique(
        locations[1, same_doc_repeats] * len(origins) + origins[same_doc_repeats],
        return_index=True,
    )
    return np.sort(np.r_[earliest, same_doc_repeats[unique_indices]]), links[:, is_new]


def _find_candidate_blocks(
    texts: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """For each ``block`` of a ``doc_id``, find earlier blocks that together contain all of its duplicate windows.

    Duplicates within a batch are linked map-side, and only the batch's earliest occurrence of a window is
    indexed. A very common passage therefore adds one entry per batch rather than one per document.
    """
    spark = texts.sparkSession
    text_size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        text_size // _SHARD_TEXT_BYTES,
    )
    link_ddl = "shard long, links binary"
    link_schema, shards_per_entry = arrow_schema(link_ddl), 1
    while shards_per_entry * _FAN_OUT < shard_count:
        shards_per_entry *= _FAN_OUT

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (fingerprints, shard_hashes), counts = _window_fingerprints(
                batch["text"].to_pylist(), min_words
            )
            locations = np.array(
                [
                    np.repeat(batch["doc_id"].to_numpy(), counts),
                    offsets_within_runs(counts) // block_windows,
                ]
            )
            unlinked, links = _link_to_earliest(fingerprints, locations)
            routed = np.vstack(
                [locations, (shard_hashes % np.uint64(shard_count)).view(np.int64)]
            )
            yield from _encode_index_entries(
                fingerprints[unlinked], routed[:, unlinked], links, shards_per_entry
            ).to_batches()

    def resolve_shard(shard: pa.Table) -> pa.Table:
        fingerprints, routed, known_links = _decode_index_entries(shard)
        links = np.c_[_link_to_earliest(fingerprints, routed[:2])[1], known_links]
        reader_hashes = (links[0] * _ODD_MIXER + links[1]) * _ODD_MIXER >> 24
        buckets = _group_indices_by_shard(reader_hashes % shard_count)
        return pa.Table.from_pylist(
            [
                {"shard": shard_id, "links": _delta_encode(links[:, indices])}
                for shard_id, indices in buckets
            ],
            link_schema,
        )

    def deduplicate_links(shard: pa.Table) -> pa.Table:
        """Drop duplicate links. A duplicated block's windows span many shards, and each shard emits the same link."""
        return (
            pa.table(list(_delta_decode(shard["links"].to_pylist(), 4)), _LINK)
            .group_by(_LINK)
            .aggregate([])
        )

    resolved = (
        _reshard_entries(
            map_slices(texts, build_index_entries, _ENTRIES), shards_per_entry
        )
        .groupBy("shard")
        .applyInArrow(resolve_shard, link_ddl)
    )
    return resolved.groupBy("shard").applyInArrow(
        deduplicate_links, ", ".join(f"{name} long" for name in _LINK)
    )


def _encode_index_entries(
    fingerprints: np.ndarray,
    routed: np.ndarray,
    links: np.ndarray,
    shards_per_entry: int,
) -> pa.Table:
    """Encode windows as one entry per ``shards_per_entry`` shards. ``routed`` has rows of ids, blocks and shards.

    The ``links`` are already resolved. They are distributed round-robin across the entries so that the texts are
    scanned only once.
    """
    buckets = _group_indices_by_shard(routed[2] // shards_per_entry)
    return pa.Table.from_pylist(
        [
            {
                "shard": shard,
                "fingerprints": fingerprints[indices].tobytes(),
                "routed": _delta_encode(routed[:, indices]),
                "links": _delta_encode(links[:, bucket_index :: len(buckets)]),
            }
            for bucket_index, (shard, indices) in enumerate(buckets)
        ]
    )


def _decode_index_entries(
    entries: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fingerprints = np.frombuffer(
        b"".join(entries["fingerprints"].to_pylist()), np.uint64
    )
    return (
        fingerprints,
        _delta_decode(entries["routed"].to_pylist(), 3),
        _delta_decode(entries["links"].to_pylist(), 4),
    )


def _reshard_entries(entries: DataFrame, shards_per_entry: int) -> DataFrame:
    """Recursively split multi-shard entries into single-shard entries. Each task handles about one shard of data."""
    if shards_per_entry == 1:
        return entries
    next_shards_per_entry = shards_per_entry // _FAN_OUT
    salted_groups = entries.withColumn(
        "share", F.pmod(F.xxhash64("fingerprints"), F.lit(shards_per_entry))
    ).groupBy("shard", "share")
    return _reshard_entries(
        salted_groups.applyInArrow(
            lambda group: _encode_index_entries(
                *_decode_index_entries(group), next_shards_per_entry
            ),
            _ENTRIES,
        ),
        next_shards_per_entry,
    )


def _group_indices_by_shard(shards: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group indices by shard id, downcasting first because narrow integer types sort several times faster."""
    return group_indices_by_value(
        shards.astype(np.min_scalar_type(shards.max(initial=0)))
    )


def _delta_encode(rows: np.ndarray) -> bytes:
    """Delta-encode and compress rows of slowly changing integers, using about one byte per change."""
    return zstandard.compress(np.diff(rows, prepend=0).tobytes(), 1)


def _delta_decode(buffers: Iterable[bytes], rows: int) -> np.ndarray:
    deltas = [
        np.frombuffer(zstandard.decompress(buffer), np.int64).reshape(rows, -1)
        for buffer in buffers
    ]
    return np.concatenate([np.cumsum(delta, axis=1) for delta in deltas], axis=1)


def _blocks(texts: DataFrame, min_words: int, block_windows: int) -> DataFrame:
    schema_ddl = "doc_id long, version long, block long, words binary"
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = []
            for document_id, version, text in dict.fromkeys(
                zip(*batch.to_pydict().values())
            ):
                words = text.split()
                for block, start in enumerate(
                    range(0, len(words) - min_words + 1, block_windows)
                ):
                    block_words = words[start : start + block_windows + min_words - 1]
                    blocks.append((document_id, version, block, b" ".join(block_words)))
            if blocks:
                yield record_batch(zip(*blocks), schema)

    return map_slices(texts, process_partition, schema_ddl)


def _factorize_documents(
    candidates: Staged, blocks: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """Compute the long ``factors`` per ``doc_id`` and ``version``. A task processes a reference before its readers."""
    reference_keys = ["reference_id", "reference_block"]
    replica_counts = candidates.rows.groupBy(reference_keys).agg(
        F.ceil(F.count("*") / _READERS_PER_COPY).alias("copies")
    )
    hot_keys = HotKeys.find(candidates.rows, *reference_keys, at_most=candidates.count)
    salted = materialize(
        hot_keys.join(
            candidates.rows, materialize(replica_counts), reference_keys
        ).select(
            *reference_keys,
            F.pmod(F.xxhash64("doc_id", "block"), F.col("copies")).alias("copy"),
            "doc_id",
            "block",
        )
    )
    references = (
        salted.select(*reference_keys, "copy")
        .distinct()
        .select("*", *reference_keys, F.lit(False))
    )
    required_blocks = (
        salted.withColumn("is_reader", F.lit(True))
        .union(references)
        .join(blocks, ["doc_id", "block"])
    )
    schema_ddl = "doc_id long, version long, start long, end long"
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, versions = None, {}
        for batch in batches:
            factors = []
            for row in batch.to_pylist():
                if current_key != (
                    current_key := (row["reference_id"], row["reference_block"])
                ):
                    versions = {}
                if row["is_reader"]:
                    words, offset = row["words"].split(), row["block"] * block_windows
                    matches = [
                        span
                        for block in versions.values()
                        for span in block.long_factors(words, min_words)
                    ]
                    factors += [
                        (row["doc_id"], row["version"], offset + start, offset + end)
                        for start, end in matches
                    ]
                elif row["version"] not in versions:
                    versions[row["version"]] = ReferenceBlock(row["words"].split())
            if factors:
                yield record_batch(zip(*factors), schema)

    sorted_blocks = required_blocks.repartition(
        *reference_keys, "copy"
    ).sortWithinPartitions(*reference_keys, "is_reader")
    by_document = sorted_blocks.mapInArrow(process_partition, schema_ddl).groupBy(
        "doc_id", "version"
    )
    return by_document.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("factors")
    )


def _merge(factors: Iterable[dict]) -> list[dict]:
    """Merge sorted spans that overlap or are adjacent."""
    spans: list[dict] = []
    for factor in factors:
        if spans and factor["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], factor["end"])
        else:
            spans.append(factor)
    return spans


def _remove_spans(texts: DataFrame) -> DataFrame:
    schema_ddl = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text binary"
    schema = arrow_schema(schema_ddl)

    def remove_row_spans(row: dict) -> tuple:
        words = row["text"].split()
        spans = _merge(row["factors"] or [])
        bounds = [0, *(bound for span in spans for bound in span.values()), len(words)]
        kept_segments = [
            b" ".join(words[start:end])
            for start, end in zip(bounds[::2], bounds[1::2])
            if start < end
        ]
        return (
            row["doc_id"],
            len(words),
            sum(span["end"] - span["start"] for span in spans),
            spans,
            b" ".join(kept_segments),
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(zip(*map(remove_row_spans, batch.to_pylist())), schema)

    result = map_slices(
        texts.select("doc_id", "text", "factors"),
        process_partition,
        schema_ddl,
        spread=False,
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))
