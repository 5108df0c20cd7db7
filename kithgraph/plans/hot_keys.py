"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.settings import BROADCAST_ROWS, HOT_KEY_ROWS, LIST_BLOCK_SIZE

# Caps the size of the broadcast table. If more keys than this reach the threshold, the threshold is too low
# for the input: a key with a millionth of the rows is less than one task's share of any shuffle.
_MAX_TABLE_ROWS = 1_000_000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_HITS = 100
_WAYS_PER_PARTITION = 4


def fingerprint(*key_cols: Column | str) -> Column:
    """Return the 64-bit hash that identifies a key in `HotKeys`."""
    return F.xxhash64(*key_cols)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    num_salts: Column,
    how: str = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Equi-join by splitting each key of ``df`` into ``num_salts`` buckets and replicating ``lookup`` rows to each.

    ``num_salts`` must be the same for all rows of a key, on both sides. The salt comes from a hash of the whole row
    unless ``spread_by`` is given, so it is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be salted: it would repeat unmatched table rows"
        )
    salt_source = F.xxhash64(*df.columns) if spread_by is None else spread_by
    salted = df.withColumn(
        "_salt",
        F.when(num_salts > 1, F.pmod(salt_source, num_salts)).otherwise(0).cast("int"),
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), (num_salts - 1).cast("int")))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size_col: str
) -> DataFrame:
    """Pair all rows of each key, processing one block of ``left`` per task.

    The join column ``size_col`` holds each key's row count. Tasks are balanced by output size, which is quadratic
    in that count.
    """
    return salted_join(
        left,
        right,
        [*on, size_col],
        F.ceil(F.col(size_col) / LIST_BLOCK_SIZE.get(left.sparkSession)),
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task. Empty and falsy if there are none.

    ``table`` holds each hot key's ``_fingerprint`` and its number of salt buckets, ``_ways``.
    Key frequencies are estimated from a sample. The sample only affects partitioning: every row is
    still processed, and false positives or negatives do not change the result.
    """

    table: DataFrame | None = None
    key_types: tuple[str, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, *keys: str, at_most: int | None = None) -> HotKeys:
        """Detect hot values of ``keys``. Skip the scan if ``at_most``, a bound on rows per key, rules them out."""
        spark = df.sparkSession
        threshold = HOT_KEY_ROWS.get(spark)
        if at_most is not None and at_most < threshold:
            return cls()
        fraction = min(1.0, _SAMPLE_HITS / threshold)
        sampled = df.select(fingerprint(*keys).alias("_fingerprint")).sample(
            fraction, seed=0
        )
        key_loads = sampled.groupBy("_fingerprint").agg(
            (F.count("*") / (threshold * fraction)).alias("load")
        )
        max_salts = _WAYS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = (
            F.least(F.ceil("load") * _WAYS_PER_PARTITION, F.lit(max_salts))
            .cast("int")
            .alias("_ways")
        )
        for exponent in count():
            hot_keys = key_loads.filter(F.col("load") >= 2**exponent).select(
                "_fingerprint", num_salts
            )
            collected = hot_keys.limit(_MAX_TABLE_ROWS + 1).toArrow()
            if collected.num_rows <= _MAX_TABLE_ROWS:
                break
        types = dict(df.dtypes)
        return (
            cls(spark.createDataFrame(collected), tuple(types[key] for key in keys))
            if collected.num_rows
            else cls()
        )

    def __bool__(self) -> bool:
        return self.table is not None

    def with_ways(
        self, df: DataFrame, keys: Sequence[str], output_col: str = "_ways"
    ) -> DataFrame:
        """Add the number of salt buckets for each row's key, which exceeds 1 if and only if the key is hot."""
        if not self:
            return df.withColumn(output_col, F.lit(1))
        cast_keys = [
            F.col(key).try_cast(key_type)
            for key, key_type in zip(keys, self.key_types, strict=True)
        ]
        hot_keys = F.broadcast(self.table.toDF("_fingerprint", output_col))
        joined = df.join(
            hot_keys, fingerprint(*cast_keys) == F.col("_fingerprint"), "left"
        )
        return joined.drop("_fingerprint").withColumn(
            output_col, F.coalesce(output_col, F.lit(1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        spread_by: Column | None = None,
    ) -> DataFrame:
        """Join a skewed ``df`` to a ``lookup`` table with few rows per key, salting only the hot keys.

        Hot keys are matched against the leading columns of ``on``.
        """
        join_keys = _as_list(on)
        if not self:
            return df.join(lookup, join_keys, how)
        df, lookup = (
            self.with_ways(side, join_keys[: len(self.key_types)])
            for side in (df, lookup)
        )
        return salted_join(df, lookup, join_keys, F.col("_ways"), how, spread_by).drop(
            "_ways"
        )

    def join_on_pair(
        self, df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join on two user columns. A pair can be hot only if both users are, so only those pairs are salted."""
        if not self:
            return df.join(lookup, list(on), how)
        df, lookup = (
            self.with_ways(self.with_ways(side, on[:1]), on[1:], "_other")
            for side in (df, lookup)
        )
        return salted_join(df, lookup, on, F.least("_ways", "_other"), how).drop(
            "_ways", "_other"
        )

    def attach(
        self,
        df: DataFrame,
        users: DataFrame,
        on: str,
        suffix: str = "",
        how: str = "inner",
    ) -> DataFrame:
        """Join ``users``, a table keyed by ``user_id``, to ``df`` on the user id column ``on``."""
        renames = {
            name: on if name == "user_id" else name + suffix for name in users.columns
        }
        return self.join(df, users.toDF(*renames.values()), on, how)

    def attach_to_pair(
        self, pairs: DataFrame, users: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a per-user table on both ``user_a`` and ``user_b``, suffixing its columns with ``_a`` and ``_b``."""
        return self.attach(
            self.attach(pairs, users, "user_a", "_a", how), users, "user_b", "_b", how
        )


NO_HOT_KEYS = HotKeys()


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count``, an upper bound on its rows, is within the limit."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS.get(df.sparkSession) else df


def join_counted(
    df: DataFrame,
    lookup: DataFrame,
    row_count: int,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Join to a narrow ``lookup`` of ``row_count`` rows, using a broadcast join if small and a salted join if not."""
    join_keys = _as_list(on)
    if row_count <= BROADCAST_ROWS.get(df.sparkSession):
        return df.join(F.broadcast(lookup), join_keys, how)
    return HotKeys.find(df, *join_keys).join(df, lookup, join_keys, how, spread_by)


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
