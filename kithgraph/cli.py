"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from kithgraph.filesystem import HadoopPath
from kithgraph.jobs import batch, feeds, release, reports, sharding, transfer
from kithgraph.operators.network import Network
from kithgraph.operators.profiles import current_profiles
from kithgraph.queries.catalog import all_queries
from kithgraph.session import build_session
from kithgraph.sources.lines import number_lines, read_lines
from kithgraph.sources.tables import write_table


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, not {text!r}")
    return key, value


# Argument definitions shared by all commands. Each name matches the corresponding parameter of the command's handler.
_ARGUMENTS: dict[str, dict] = {
    "friends": {"help": "friend-list text: a file, a folder or a glob"},
    "profiles": {"help": "profile text: a file, a folder or a glob"},
    "report": {"help": "the output folder of shared-friends"},
    "requests": {"help": "Parquet table with user_a and user_b"},
    "edge_table": {"help": "Parquet table with user_id, pos and friend_id"},
    "profile_table": {"help": "Parquet table of profiles with row_no"},
    "friend_log": {"help": "Parquet table of added and removed friends"},
    "profile_log": {"help": "Parquet table of profile changes"},
    "user_a": {"type": int, "help": "a user id"},
    "user_b": {"type": int, "help": "another user id"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "data_dir": {"help": "folder of the Parquet tables"},
    "output": {"help": "folder to write to"},
    "key_output": {
        "help": "folder for the table that leads back to the real ids; keep it private"
    },
    "--secret-file": {
        "required": True,
        "metavar": "FILE",
        "help": "local file whose text decides the new ids",
    },
    "--min-group": {
        "type": int,
        "default": 10,
        "help": "how many users must share what is shown (default: 10)",
    },
    "--length": {
        "type": int,
        "default": 10,
        "help": "how many events a feed holds (default: 10)",
    },
    "--users": {
        "type": int,
        "nargs": 2,
        "required": True,
        "metavar": "ID",
        "help": "the pair for the details report",
    },
    "-k": {
        "type": int,
        "default": 10,
        "help": "how many pairs to report (default: 10)",
    },
    "--shards": {
        "type": int,
        "default": 16,
        "help": "how many shards to make (default: 16)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the day for ages (default: today)",
    },
    "--missing": {
        "choices": ["carry", "skip"],
        "default": "carry",
        "help": "give a friend of unknown age the last known age in the list (default), or leave them out",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed id instead of skipping its line",
    },
    "--conf": {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark or library setting, such as spark.checkpoint.dir; may be repeated",
    },
}


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    return number_lines(read_lines(spark, path))


def _run_common_friends(
    spark: SparkSession, friends: str, requests: str, output: str, strict: bool
) -> None:
    """Report the common friend ids of each user pair in the requests table."""
    reports.write_common_friends(
        spark, friends, spark.read.parquet(requests), output, strict
    )


def _run_all_reports(spark: SparkSession, **arguments) -> None:
    """Write all four reports as one batch. Rerun to resume an interrupted batch."""
    for result in batch.write_all_reports(spark, **arguments):
        print(
            result.job_name,
            "reused" if result.reused else "written",
            result.path,
            sep="\t",
        )


def _load_edges(spark: SparkSession, friends: str, output: str) -> None:
    """Load sanitized friend-list text into a table with one row per list entry."""
    transfer.load_sanitized_edges(_read_numbered_lines(spark, friends), output)


def _validate(spark: SparkSession, friends: str, profiles: str, output: str) -> None:
    """Validate both text inputs and quarantine each invalid line with its rejection reason."""
    transfer.validate_lines(
        _read_numbered_lines(spark, friends),
        _read_numbered_lines(spark, profiles),
        output,
    )


def _export_friend_lists(
    spark: SparkSession, edge_table: str, profile_table: str, output: str
) -> None:
    """Export the edge table as friend-list text."""
    transfer.export_friend_lists(
        Network(spark.read.parquet(edge_table)),
        spark.read.parquet(profile_table),
        output,
    )


def _export_profiles(spark: SparkSession, profile_table: str, output: str) -> None:
    """Export current profiles as text, rejecting those that the format cannot represent."""
    transfer.export_profiles(
        current_profiles(spark.read.parquet(profile_table)), output
    )


def _shard_friend_lists(
    spark: SparkSession, edge_table: str, output: str, shards: int
) -> None:
    """Partition the edge table into balanced shards that co-locate friends."""
    sharding.shard_friend_lists(Network(spark.read.parquet(edge_table)), output, shards)


def _build_feeds(
    spark: SparkSession,
    edge_table: str,
    friend_log: str,
    profile_log: str,
    output: str,
    length: int,
) -> None:
    """Write each user's feed of the latest friend additions and profile edits by the users they list."""
    feeds.write_friend_feeds(
        *map(spark.read.parquet, (edge_table, friend_log, profile_log)), output, length
    )


def _release(
    spark: SparkSession,
    edge_table: str,
    profile_table: str,
    secret_file: str,
    **arguments,
) -> None:
    """Publish the network with pseudonymized ids, suppressing location and birth decade for small groups."""
    network = Network(spark.read.parquet(edge_table))
    profiles = current_profiles(spark.read.parquet(profile_table))
    release.publish_anonymized_network(
        network,
        profiles,
        secret=Path(secret_file).read_text("utf-8").strip(),
        **arguments,
    )


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query and write its result as a Parquet table."""
    HadoopPath(spark, output).require_absent()
    write_table(all_queries()[name](spark, data_dir), output)


_COMMANDS: dict[str, tuple[Callable[..., object], str]] = {
    "shared-friends": (reports.write_shared_friends, "friends output --strict"),
    "top-pairs": (reports.write_top_pairs, "report output -k"),
    "pair-details": (
        reports.write_pair_details,
        "user_a user_b friends profiles output --strict",
    ),
    "common-friends": (_run_common_friends, "friends requests output --strict"),
    "friend-age-summary": (
        reports.write_friend_age_summary,
        "profiles friends output --as-of --missing --strict",
    ),
    "friend-age-ranking": (
        reports.write_friend_age_ranking,
        "profiles friends output --as-of --missing --strict",
    ),
    "all-reports": (
        _run_all_reports,
        "friends profiles output --users --as-of --strict",
    ),
    "validate": (_validate, "friends profiles output"),
    "load-friend-lists": (transfer.load_friend_lists, "friends output --strict"),
    "load-edges": (_load_edges, "friends output"),
    "load-profiles": (transfer.load_profiles, "profiles output --strict"),
    "import-pair-report": (transfer.import_pair_report, "report output"),
    "export-friend-lists": (_export_friend_lists, "edge_table profile_table output"),
    "export-profiles": (_export_profiles, "profile_table output"),
    "shard-friend-lists": (_shard_friend_lists, "edge_table output --shards"),
    "build-feeds": (_build_feeds, "edge_table friend_log profile_log output --length"),
    "release": (
        _release,
        "edge_table profile_table output key_output --secret-file --min-group",
    ),
    "query": (_run_query, "name data_dir output"),
}


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithgraph", description="Social-graph analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in [*argument_names.split(), "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    query_descriptions = [
        f"  {name}\n      {_get_docstring_summary(query)}"
        for name, query in all_queries().items()
    ]
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_descriptions])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("run")
    settings = dict(arguments.pop("conf"))
    try:
        handler(build_session(settings=settings), **arguments)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"kithgraph: {error}", file=sys.stderr)
        return 1
    return 0
