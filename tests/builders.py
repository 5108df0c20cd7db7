"""Helpers for building small, inline test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph import Network, build_session, settings

AS_OF = date(2024, 6, 15)
START = datetime(2024, 6, 1, tzinfo=timezone.utc)

# Thresholds low enough for a few dozen rows to exercise every skew-handling path meant for users with millions.
FORCE_SKEW_CONF = {
    settings.HOT_KEY_ROWS.key: "8",
    settings.LIST_BLOCK_SIZE.key: "4",
    settings.BROADCAST_ROWS.key: "1",
    settings.CELEBRITY_FRIENDS.key: "9",
    settings.BUCKET_ROWS.key: "150",
    # Otherwise AQE would coalesce all partitions of a tiny table into one.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def start_session() -> SparkSession:
    """Start a local Spark session that allows two attempts per task.

    The time zone has a half-hour UTC offset to verify that no result depends on it.
    """
    session = build_session(
        "kithgraph-tests",
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark: SparkSession, schema: str, values: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    arrow_table = df.select(*columns or df.columns).toArrow()
    values = zip(*[column.to_pylist() for column in arrow_table.columns])
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def make_edges(
    spark: SparkSession, lists: Mapping[int, Sequence[int | None]]
) -> DataFrame:
    edges = [
        (user, pos, friend, None)
        for user, friends in lists.items()
        for pos, friend in enumerate(friends)
    ]
    return table(
        spark, "user_id bigint, pos int, friend_id bigint, added_at timestamp", edges
    )


def make_network(
    spark: SparkSession, lists: Mapping[int, Sequence[int | None]]
) -> Network:
    return Network(make_edges(spark, lists))


def make_mutual_lists(pairs: Iterable[tuple[int, int]]) -> dict[int, list[int]]:
    """Build adjacency lists with an edge in both directions for each pair."""
    lists: dict[int, list[int]] = {}
    for a, b in pairs:
        lists.setdefault(a, []).append(b)
        lists.setdefault(b, []).append(a)
    return lists


def make_profiles_with_ages(
    spark: SparkSession, ages: Mapping[int, int | None]
) -> DataFrame:
    schema = "user_id bigint, first_name string, address string, city string, state string, birth_date date"
    birth_dates = {
        user: None if age is None else date(AS_OF.year - age, 1, 1)
        for user, age in ages.items()
    }
    return table(
        spark,
        schema,
        [
            (user, f"n{user}", "street", "town", "land", dob)
            for user, dob in birth_dates.items()
        ],
    )


def at_minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


FRIEND_CHANGES_SCHEMA = (
    "change_id bigint, user_id bigint, friend_id bigint, change_type string, changed_at timestamp, "
    "received_at timestamp"
)


def friend_changes(spark: SparkSession, changes: Iterable[tuple]) -> DataFrame:
    """Build a change log from (change_id, user_id, friend_id, change_type, minute) tuples, with no arrival delay."""
    return table(
        spark,
        FRIEND_CHANGES_SCHEMA,
        [
            (*change, at_minute(minute), at_minute(minute))
            for *change, minute in changes
        ],
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files in ``output_dir``, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]
