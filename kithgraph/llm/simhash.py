"""Near-duplicate detection with SimHash (Charikar, STOC 2002): fingerprints of similar texts differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.components import connected_components
from kithgraph.llm.documents import join_documents_by_row_key, row_key, text_bytes
from kithgraph.llm.hamming import BITS, find_hamming_links
from kithgraph.llm.tasks import map_text_to_columns
from kithgraph.operators.edges import PAIR
from kithgraph.plans.hot_keys import HotKeys
from kithgraph.plans.scratch import materialize, stage

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased. A text shorter than a shingle is a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``keep_key`` (the key of the row to keep).

    Fingerprints are linked when their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component. Exact duplicates share a fingerprint, which is searched only once.

    Null texts and texts with no words have fingerprint 0 and are linked like any other. Long texts are never
    truncated; their shingles are hashed in bounded batches. Rows with a null id are included, but ``component_id``
    is null only if every id in the component is null. Duplicate rows each produce an output row.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    texts = documents.select(row_key(), text_bytes())
    fingerprints = stage(
        map_text_to_columns(
            texts,
            lambda batch: [[simhash(t, shingle_words) for t in batch]],
            "fingerprint long",
        )
    )
    component_labels = connected_components(
        find_hamming_links(fingerprints.rows, max_distance).toDF(*PAIR)
    ).toDF("fingerprint", "leader")

    hot_keys = HotKeys.find(
        fingerprints.rows, "fingerprint", at_most=fingerprints.count
    )
    members = hot_keys.join(
        fingerprints.rows, materialize(component_labels), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("leader", F.coalesce("leader", "fingerprint"))
    )
    min_row_key = F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"]
    components = materialize(
        members.groupBy("leader").agg(min_row_key.alias("keep_key"))
    )
    return (
        HotKeys.find(members, "leader", at_most=fingerprints.count)
        .join(members, components, "leader")
        .select(
            "row_key.doc_id",
            "fingerprint",
            F.col("keep_key.doc_id").alias("component_id"),
            "keep_key",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, choosing the smallest id and retaining all columns."""
    keep_keys = find_near_duplicates(documents, shingle_words, max_distance).select(
        F.col("keep_key").alias("row_key")
    )
    return join_documents_by_row_key(documents, keep_keys.distinct()).select("row.*")
