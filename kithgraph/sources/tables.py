"""The seven Parquet tables of the social network dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PROFILE_TEXT_FIELDS = (
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zip",
    "country",
    "username",
)
PROFILE_FIELDS = (*PROFILE_TEXT_FIELDS, "birth_date")
PROFILE_FIELDS_SCHEMA = (
    ", ".join(f"{name} string" for name in PROFILE_TEXT_FIELDS) + ", birth_date date"
)

_LINES_SCHEMA = "line_no bigint, file_name string, line_text string"
_CHANGE_TIMES = "changed_at timestamp, received_at timestamp"


@dataclass(frozen=True)
class Tables:
    """Readers for the tables in ``folder``, each a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def friend_lines(self) -> DataFrame:
        """Archived friend-list text files, one row per line."""
        return self._read("friend_lines", _LINES_SCHEMA)

    @property
    def profile_lines(self) -> DataFrame:
        """Archived profile text files, one row per line."""
        return self._read("profile_lines", _LINES_SCHEMA)

    @property
    def friend_edges(self) -> DataFrame:
        """Directed edges, one row per friend-list entry."""
        return self._read(
            "friend_edges",
            "user_id bigint, pos int, friend_id bigint, added_at timestamp",
        )

    @property
    def user_profiles(self) -> DataFrame:
        """Profiles as ingested. The row with the highest ``row_no`` is a user's current profile."""
        return self._read(
            "user_profiles", f"row_no bigint, user_id bigint, {PROFILE_FIELDS_SCHEMA}"
        )

    @property
    def pair_requests(self) -> DataFrame:
        """Lookup requests for the shared friends of two users."""
        schema = "request_id bigint, user_a bigint, user_b bigint, requested_at timestamp, invited boolean"
        return self._read("pair_requests", schema)

    @property
    def friend_changes(self) -> DataFrame:
        """Change log of friend additions and removals since the ``friend_edges`` snapshot."""
        schema = f"change_id bigint, user_id bigint, friend_id bigint, change_type string, {_CHANGE_TIMES}"
        return self._read("friend_changes", schema)

    @property
    def profile_changes(self) -> DataFrame:
        """Change log of profile edits, sign-ups and account closures since the ``user_profiles`` snapshot."""
        schema = f"change_id bigint, user_id bigint, change_type string, {PROFILE_FIELDS_SCHEMA}, {_CHANGE_TIMES}"
        return self._read("profile_changes", schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back. Fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
