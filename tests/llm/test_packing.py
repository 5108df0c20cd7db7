"""Tests that sequence packing round-trips exactly to the token IDs from the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kithgraph.llm.packing import (
    split_into_power_of_two_pieces,
    decompose,
    assign_sequence_ids,
    stored_order,
    write_buckets,
)
from kithgraph.llm.queries import TOKENIZER_FILE
from kithgraph.llm.tokenizer import ByteTokenizer
from tests.builders import rows, session_settings
from tests.llm.corpus import (
    make_documents,
    make_empty_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.test_retries import inject_task_failures


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def fast(path):
    return ByteTokenizer(Path(path).read_text(encoding="utf-8"))


edge_case_fragments = st.sampled_from(
    [*"    \n\t\x1c\x85\xa0 　ab1.<é—😀", "'s", "the", "<|endoftext|>"]
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(edge_case_fragments | st.text(max_size=2), max_size=20).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_tokenizers_library(fast, plain_ids, texts):
    assert [list(ids) for ids in fast.encode([text.encode() for text in texts])] == [
        *map(plain_ids, texts)
    ]


def test_encodes_long_whitespace_run(fast, plain_ids):
    text = " " * 1_100_000 + "end"
    assert list(fast.encode([text.encode()])[0]) == plain_ids(text)


def test_splits_remainder_into_powers_of_two():
    starts, lengths = zip(*split_into_power_of_two_pieces(4_396, 2_048))
    assert (starts, lengths) == (
        (0, 2_048, 4_096, 4_352, 4_384, 4_392),
        (2_048, 2_048, 256, 32, 8, 4),
    )


def test_handles_edge_case_rows(spark, path, plain_ids):
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = np.array([*plain_ids(text), 1], "<u4")
        expected.update(
            (doc_id, start, len(ids), ids[start : start + length].tobytes())
            for start, length in split_into_power_of_two_pieces(len(ids), 2_048)
        )
    sequences = assign_sequence_ids(
        decompose(make_edge_case_documents(spark), path, end_id=1)
    )
    assert Counter(rows(sequences, "doc_id", "start", "doc_tokens", "ids")) == expected
    assert rows(sequences, "sequence_id", "offset") == [
        (n, 0) for n in range(expected.total())
    ]
    assert (
        rows(
            assign_sequence_ids(decompose(make_empty_documents(spark), path, end_id=1))
        )
        == []
    )


def test_buckets_are_numbered_in_given_order_and_partitioned_by_length(
    spark, path, tmp_path, everything_is_hot
):
    rng = random.Random(0)
    documents = make_documents(spark, [(n, generate_text(rng, n)) for n in range(40)])
    write_buckets(
        assign_sequence_ids(decompose(documents, path, 1, 8, order=-F.col("doc_id"))),
        str(tmp_path / "out"),
    )
    assert {
        partition_dir.name for partition_dir in (tmp_path / "out").glob("length=*")
    } == {f"length={n}" for n in (1, 2, 4, 8)}
    written_rows = rows(
        spark.read.parquet(str(tmp_path / "out")),
        "sequence_id",
        "length",
        "doc_id",
        "start",
    )
    assert written_rows == sorted(
        written_rows, key=lambda row: (row[1], -row[2], row[3])
    )


@pytest.mark.parametrize(
    "split_bytes", ["1g", "2k"], ids=["files_share_a_task", "files_are_split"]
)
def test_stored_order_is_numeric_regardless_of_file_size(
    spark, path, tmp_path, split_bytes
):
    rng = random.Random(0)
    for file_index, name in enumerate(
        ["00002-x-c000", "10001-x-c999", "10001-x-c1000", "100000-x-c000"]
    ):
        ids = range(100 * file_index, 100 * file_index + 10 * (file_index + 1))
        part = pa.table({"doc_id": ids, "text": [generate_text(rng, 20) for _ in ids]})
        pq.write_table(part, tmp_path / f"part-{name}.snappy.parquet", row_group_size=7)
    read_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(
        spark, read_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        sequences = assign_sequence_ids(
            decompose(
                spark.read.parquet(str(tmp_path)), path, 1, 8, order=stored_order()
            )
        )
    packed = rows(sequences, "sequence_id", "length", "doc_id", "start")
    assert packed == [
        (n, *piece) for n, piece in enumerate(sorted(row[1:] for row in packed))
    ]


def test_token_ids_are_checkpointed_once_and_never_shuffled(spark, path, tmp_path):
    rng = random.Random(0)
    documents = make_documents(
        spark, [(n, generate_text(rng, n)) for n in range(40)]
    ).orderBy(F.desc("doc_id"))
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            sequences = assign_sequence_ids(decompose(documents, path, 1, 8))
    assert (
        len(
            {
                file.parent
                for file in tmp_path.rglob("*.parquet")
                if "ids" in pq.read_schema(file).names
            }
        )
        == 1
    )
    assert (
        "partitioning" not in sequences._jdf.queryExecution().executedPlan().toString()
    )
    packed = rows(sequences, "sequence_id", "length", "doc_id", "start")
    assert packed == sorted(packed, key=lambda row: (row[1], -row[2], row[3]))


def test_sequence_ids_are_stable_across_task_retries(spark, path):
    rng = random.Random(0)
    documents = make_documents(spark, [(n, generate_text(rng, n)) for n in range(40)])
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        retried = rows(
            inject_task_failures(
                assign_sequence_ids(
                    inject_task_failures(decompose(documents, path, 1, 8))
                )
            )
        )
    assert retried == rows(assign_sequence_ids(decompose(documents, path, 1, 8)))


def test_rejects_non_power_of_two_max_length(spark, path):
    with pytest.raises(ValueError, match="power of two"):
        decompose(make_empty_documents(spark), path, 1, max_length=1_000)
