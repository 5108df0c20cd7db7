"""Checksums over groups of ids, for comparing memberships without listing them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kithgraph.llm.tasks import record_batch

# Ids that agree in all but so many low bits are printed together.
_ID_RANGE_BITS = 12
_GROUPS_PER_BATCH = 10_000


def compute_id_list_digests(
    rows: DataFrame, keys: Sequence[str], ids: str, name: str
) -> DataFrame:
    """Per group of ``keys``, the SHA-256 in hex of its non-null ``ids``: decimal, ascending and joined by commas.

    Stretches of ids are sorted and printed all over the cluster. SHA-256 has to read them one after the other,
    so they stream through one task, which holds a batch of stretches at a time and never a whole group.
    """
    stretch = F.shiftright(F.col(ids).cast("long"), _ID_RANGE_BITS).alias("_stretch")
    printed = F.array_join(
        F.sort_array(F.collect_list(ids)).cast("array<string>"), ","
    ).alias("_printed")
    stretches = rows.dropna(subset=[ids]).groupBy(*keys, stretch).agg(printed)
    columns = rows.select(*keys, F.lit("").alias(name)).schema
    schema = to_arrow_schema(columns)

    def digest(parts: Iterator[tuple]) -> str:
        running = hashlib.sha256(next(parts)[-1].encode())
        for part in parts:
            running.update(f",{part[-1]}".encode())
        return running.hexdigest()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in zip(*batch.to_pydict().values()))
        digests = (
            (*key, digest(group))
            for key, group in groupby(parts, lambda part: part[:-1])
        )
        while some := list(islice(digests, _GROUPS_PER_BATCH)):
            yield record_batch(zip(*some), schema)

    in_order = stretches.repartition(*keys).sortWithinPartitions(*keys, "_stretch")
    return in_order.select(*keys, "_printed").mapInArrow(compute, columns)
