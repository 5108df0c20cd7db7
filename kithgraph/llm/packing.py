"""Sequence packing by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

A document of 2,348 tokens is split into pieces of 2,048, 256, 32, 8 and 4. Each piece is a training sequence,
and batches are sampled from buckets of equal length, so no sequence spans documents or needs padding.

Token ids are larger than the source text, so pieces are numbered in place. The task that splits a *run* of
consecutive documents counts its pieces per length, and only those counts are sorted and summed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithgraph.llm.documents import doc_id, text_or_empty
from kithgraph.llm.tasks import arrow_schema, map_slices, record_batch
from kithgraph.llm.tokenizer import ByteTokenizer
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import materialize, stage

_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, ids binary, run long, place_in_run long"
)


def split_into_power_of_two_pieces(
    token_count: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each piece of a document, longest first."""
    start = 0
    while start < token_count:
        length = min(max_length, 1 << ((token_count - start).bit_length() - 1))
        yield start, length
        start += length


def stored_order() -> Column:
    """Return an ``order`` key for `decompose` that restores the write order of a file-based table.

    Spark reads the largest files first. Its file names contain the writer task id and a per-task file counter,
    both of which are compared numerically here. Files with other names sort first, by name.
    """
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    task_id, file_index = (
        F.regexp_extract(file_name, pattern, 1).try_cast("long")
        for pattern in (r"^part-(\d+)", r"-c(\d+)\.")
    )
    return F.struct(task_id, file_index, file_name, F.input_file_block_start())


def decompose(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize documents and split them into power-of-two pieces.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` and ordering columns.
    A document is encoded as its token ids followed by ``end_id``. ``ids`` holds a piece's tokens as little-endian
    uint32 values. The byte-level BPE in ``tokenizer_file`` is read once and broadcast to the executors.

    `assign_sequence_ids` ranks the documents by ``order``. Input order is used for ties or if ``order`` is omitted.
    Consecutive rows with the same sort key form a run, so sorted input with a low-cardinality key is cheapest.

    A null or empty text yields one piece containing only ``end_id``. Long texts are split, never truncated.
    Null ids stay null, and duplicate rows each get their own pieces.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_config = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    rows = documents.select(
        doc_id(),
        (F.lit(0) if order is None else order).alias("order"),
        F.monotonically_increasing_id().alias("serial"),
        F.make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )
    passthrough_cols = ["doc_id", "order"]
    piece_schema = arrow_schema(_PIECE_SCHEMA)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        run_id = None
        run_order = None
        counts = Counter()
        for batch in batches:
            tokenizer = tokenizer or ByteTokenizer(tokenizer_config.value)
            sort_keys = batch["order"].to_pylist()
            source_rows = []
            pieces = []
            for row, encoded in enumerate(tokenizer.encode(batch["text"].to_pylist())):
                if run_id is None or sort_keys[row] != run_order:
                    run_id = batch["serial"][row].as_py()
                    run_order = sort_keys[row]
                    counts = Counter()
                ids = np.append(encoded, np.uint32(end_id)).astype("<u4", copy=False)
                for start, length in split_into_power_of_two_pieces(
                    len(ids), max_length
                ):
                    source_rows.append(row)
                    pieces.append(
                        (
                            start,
                            length,
                            len(ids),
                            ids[start : start + length].tobytes(),
                            run_id,
                            counts[length],
                        )
                    )
                    counts[length] += 1
            columns = (
                batch.select(passthrough_cols).take(source_rows).columns
                + record_batch(zip(*pieces), piece_schema).columns
            )
            yield pa.record_batch(columns, passthrough_cols + piece_schema.names)

    schema = StructType(
        rows.select(passthrough_cols).schema.fields
        + StructType.fromDDL(_PIECE_SCHEMA).fields
    )
    return map_slices(rows, compute, schema, spread=False)


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Bucket the output of `decompose` by length, replacing its ordering columns with ``sequence_id`` and ``offset``.

    Sequence ids are contiguous from 0, ordered by ascending bucket length and then by document order.
    Each sequence holds one piece, so ``offset`` is 0. The caller may modify columns such as ``ids``
    beforehand, but must not drop rows.

    The pieces are materialized once. They are shuffled only if there are too many runs to broadcast, and only once.
    """
    materialized = materialize(pieces)
    counts = materialize(materialized.groupBy("length", "order", "run").count())
    totals = (
        OrderedGroups.whole(counts, ["length", "order", "run"])
        .running_total("end", F.col("count"))
        .rows
    )
    first_id_by_length = F.map_from_entries(
        F.collect_list(F.struct("length", F.col("end") - F.col("count")))
    )
    runs = stage(totals.groupBy("run").agg(first_id_by_length.alias("first_ids")))
    sequence_id = F.col("first_ids")[F.col("length")] + F.col("place_in_run")
    return (
        join_counted(
            materialized, runs.rows, runs.count, "run", spread_by=F.col("place_in_run")
        )
        .withColumns({"sequence_id": sequence_id, "offset": F.lit(0).cast("long")})
        .drop("order", "run", "place_in_run", "first_ids")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences as Parquet, partitioned by length so a data loader can sample batches per bucket."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(path)
