"""Verify that results are unchanged when tasks fail partway through and are retried."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kithgraph import Network
from kithgraph.operators.friend_ages import attach_friend_ages, carry_forward_age
from kithgraph.operators.shared import shared_friend_counts
from kithgraph.plans.scratch import stage
from kithgraph.queries import ages, steps
from kithgraph.queries.inputs import Inputs
from tests.builders import AS_OF, session_settings
from tests.compare import assert_matches_sql


@pytest.fixture(autouse=True)
def small_batches(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it emits one Arrow batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_retries_do_not_duplicate_staged_rows_or_metrics(spark):
    staged = stage(
        inject_task_failures(spark.range(1_000, numPartitions=2)), total=F.sum("id")
    )
    assert (staged.count, staged.rows.count(), staged.metrics) == (
        1_000,
        1_000,
        {"total": 499_500},
    )


def test_salted_joins_and_sliced_windows_are_correct_after_retries(
    spark, odd_dir, everything_is_hot
):
    inputs = Inputs(spark, odd_dir)
    network = Network(inject_task_failures(inputs.friend_edges))
    counts_df = shared_friend_counts(network)
    assert_matches_sql(
        inject_task_failures(counts_df), steps.SHARED_COUNTS_SQL, odd_dir
    )

    friend_ages_df = inject_task_failures(
        attach_friend_ages(network.entries, inputs.profiles, AS_OF, network.hubs)
    )
    assert_matches_sql(
        carry_forward_age(friend_ages_df, network.hubs),
        ages.CARRIED_FRIEND_AGES_SQL,
        odd_dir,
    )
