"""Run all four report jobs as a single resumable batch.

Each report attempt writes to a new ``<output>/<job>/attempt-<n>`` directory and writes its completion
marker last. A restart reuses completed attempts and starts new ones for the remaining reports, so it
never reads, moves or deletes the partial output of an interrupted run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from kithgraph.filesystem import HadoopPath
from kithgraph.jobs import reports
from kithgraph.plans.scratch import scratch_scope

_ATTEMPT_PREFIX = "attempt-"


@dataclass(frozen=True)
class Step:
    """A report job in the batch. ``write`` receives its output path and the earlier steps' output paths by name.

    An attempt is reused only if it ran with the same ``arguments``.
    """

    name: str
    write: Callable[[str, Mapping[str, str]], object]
    arguments: tuple
    lines_subfolder: str = ""

    @property
    def marker(self) -> str:
        return (
            "_COMPLETE-"
            + hashlib.sha256(repr(self.arguments).encode()).hexdigest()[:16]
        )


@dataclass(frozen=True)
class StepResult:
    """The output path of a completed report, and whether it was reused from an earlier run."""

    job_name: str
    path: str
    reused: bool


def build_report_steps(
    spark: SparkSession,
    friends: str,
    profiles: str,
    users: Sequence[int],
    as_of: date | None,
    strict: bool = False,
) -> list[Step]:
    """Return the four report steps in execution order. The top pairs report reads the first report's output."""
    return [
        Step(
            "shared_friends_report",
            lambda path, _: reports.write_shared_friends(spark, friends, path, strict),
            arguments=(friends, strict),
        ),
        Step(
            "top_ten_pairs_report",
            lambda path, upstream_paths: reports.write_top_pairs(
                spark, upstream_paths["shared_friends_report"], path
            ),
            arguments=(friends, strict),
            lines_subfolder=reports.TOP_PAIRS_SUBFOLDER,
        ),
        Step(
            "pair_details_report",
            lambda path, _: reports.write_pair_details(
                spark, *users, friends, profiles, path, strict
            ),
            arguments=(friends, profiles, sorted(users), strict),
        ),
        Step(
            "friend_age_ranking_report",
            lambda path, _: reports.write_friend_age_ranking(
                spark, profiles, friends, path, as_of, strict=strict
            ),
            arguments=(friends, profiles, as_of, strict),
        ),
    ]


def run_steps(
    spark: SparkSession, steps: Sequence[Step], output: str
) -> list[StepResult]:
    """Run the steps in order, skipping any with a completed attempt in ``output``. Stop at the first failure."""
    results: list[StepResult] = []
    for step in steps:
        attempt_dir, is_complete = _choose_attempt(
            HadoopPath(spark, output) / step.name, step.marker
        )
        if not is_complete:
            with scratch_scope(spark):
                step.write(
                    (attempt_dir / "report").path,
                    {result.job_name: result.path for result in results},
                )
            (attempt_dir / step.marker).create_empty_file()
        results.append(
            StepResult(
                step.name,
                (attempt_dir / "report" / step.lines_subfolder).path,
                reused=is_complete,
            )
        )
    return results


def _choose_attempt(job_dir: HadoopPath, marker: str) -> tuple[HadoopPath, bool]:
    """Return ``(path, is_complete)`` for a completed attempt if one exists, otherwise for the next unused attempt."""
    names = [name for name in job_dir.names() if name.startswith(_ATTEMPT_PREFIX)]
    for name in names:
        if (job_dir / name / marker).exists():
            return job_dir / name, True
    last_attempt = max(
        (int(name.removeprefix(_ATTEMPT_PREFIX)) for name in names), default=0
    )
    return job_dir / f"{_ATTEMPT_PREFIX}{last_attempt + 1}", False


def write_all_reports(
    spark: SparkSession,
    friends: str,
    profiles: str,
    output: str,
    users: Sequence[int],
    as_of: date | None = None,
    strict: bool = False,
) -> list[StepResult]:
    """Write all four reports, reusing any completed by an earlier run with the same arguments.

    ``users`` holds the ids of the two users whose shared friends appear in the pair details report.
    """
    return run_steps(
        spark,
        build_report_steps(spark, friends, profiles, users, as_of, strict),
        output,
    )
