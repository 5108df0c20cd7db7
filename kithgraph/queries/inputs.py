"""Input data for the built-in queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from kithgraph.operators.network import Network
from kithgraph.operators.profiles import current_profiles
from kithgraph.plans.scratch import scratch_path
from kithgraph.sources.lines import restore_files
from kithgraph.sources.tables import Tables
from kithgraph.streaming.replay import replay_table


class Inputs(Tables):
    """Source tables for a single query run, in the formats that operators and jobs expect."""

    @cached_property
    def network(self) -> Network:
        return Network(self.friend_edges)

    @property
    def profiles(self) -> DataFrame:
        return current_profiles(self.user_profiles)

    @cached_property
    def friend_files(self) -> str:
        """Directory of text files restored from the archived friend lines."""
        return restore_files(
            self.friend_lines, scratch_path(self.spark, "friend-files")
        )

    @cached_property
    def profile_files(self) -> str:
        """Directory of text files restored from the archived profile lines."""
        return restore_files(
            self.profile_lines, scratch_path(self.spark, "profile-files")
        )

    @cached_property
    def output(self) -> str:
        """Unique scratch path for the job's output."""
        return scratch_path(self.spark, "output")

    def stream(self, df: DataFrame, arrival: str) -> DataFrame:
        """Replay a table as a stream, ordered by its ``arrival`` column."""
        return replay_table(df, arrival, scratch_path(self.spark, "landing"))
