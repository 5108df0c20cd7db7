"""The report programs from text files to text files, byte for byte. The people are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kithgraph.cli import main
from kithgraph.jobs import reports
from kithgraph.jobs.batch import write_all_reports
from kithgraph.sources.reports import read_friend_age_summary
from tests.builders import AS_OF, rows, read_output_lines, table, write_lines

FRIENDS = [
    "1\t2,3,4,10",
    "2\t1,3,4",
    "3\t1,2,4,10",
    "4\t1,2,3,5",
    "5\t4",
    "6\t",
    "10\t1,3",
]
PROFILE_LINES = [
    "1,Ada,Ash,1 Oak St,Austin,Texas,73301,US,ada1,6/15/1990",
    "2,Bo,Birch,2 Elm St,Boise,Idaho,83701,US,bo2,6/16/1990",
    "3,Cy,Cedar,3 Fir St,Camden,Maine,04843,US,cy3,2/29/2000",
    "4,Di,Dale,4 Yew St,Dover,Delaware,19901,US,di4,12/31/1979",
    "5,Ed,Eng,5 Bay St,Erie,Pennsylvania,16501,US,ed5,01/05/1964",
    "6,Flo,Fern,6 Ivy St,Fargo,North Dakota,58102,US,flo6,7/4/1995",
    "10,Jo,Jay,10 Gum St,Juneau,Alaska,99801,US,jo10,6/14/2004",
]
EXPECTED_SHARED_FRIENDS = [
    "1, 10\t\t3",
    "1, 2\t\t3, 4",
    "1, 3\t\t2, 4, 10",
    "1, 4\t\t2, 3",
    "2, 3\t\t1, 4",
    "2, 4\t\t1, 3",
    "3, 10\t\t1",
    "3, 4\t\t1, 2",
]
EXPECTED_TOP_PAIRS = [
    "1, 3\t\t3\t[2, 4, 10]",
    "1, 2\t\t2\t[3, 4]",
    "1, 4\t\t2\t[2, 3]",
    "2, 3\t\t2\t[1, 4]",
    "2, 4\t\t2\t[1, 3]",
    "3, 4\t\t2\t[1, 2]",
    "1, 10\t\t1\t[3]",
    "3, 10\t\t1\t[1]",
]
EXPECTED_DETAILS = ["1  3\t[ Bo: Boise, Di: Dover, Jo: Juneau]"]
EXPECTED_SUMMARY = [
    "1\tAda,34,1 Oak St,Austin,Texas,30.25",
    "2\tBo,33,2 Elm St,Boise,Idaho,34.0",
    "3\tCy,24,3 Fir St,Camden,Maine,32.75",
    "4\tDi,44,4 Yew St,Dover,Delaware,37.75",
    "5\tEd,60,5 Bay St,Erie,Pennsylvania,44.0",
    "6\t",
    "10\tJo,20,10 Gum St,Juneau,Alaska,29.0",
]
EXPECTED_RANKING = [
    "Ed\tEd,60,5 Bay St,Erie,Pennsylvania,44.0",
    "Di\tDi,44,4 Yew St,Dover,Delaware,37.75",
    "Bo\tBo,33,2 Elm St,Boise,Idaho,34.0",
    "Cy\tCy,24,3 Fir St,Camden,Maine,32.75",
    "Ada\tAda,34,1 Oak St,Austin,Texas,30.25",
    "Jo\tJo,20,10 Gum St,Juneau,Alaska,29.0",
]


@pytest.fixture
def friends(spark, tmp_path):
    return write_lines(tmp_path / "friends.txt", FRIENDS)


@pytest.fixture
def profiles(spark, tmp_path):
    return write_lines(tmp_path / "profiles.txt", PROFILE_LINES)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_shared_friends_and_top_pairs_preserve_order_across_part_files(
    friends, out, everything_is_hot
):
    assert main(["shared-friends", friends, out]) == 0
    assert len(list(Path(out).glob("part-*"))) > 1
    assert read_output_lines(out) == EXPECTED_SHARED_FRIENDS
    assert main(["top-pairs", out, f"{out}-top"]) == 0
    assert read_output_lines(f"{out}-top/final") == EXPECTED_TOP_PAIRS


def test_top_pairs_break_ties_by_numeric_id_and_treat_missing_list_as_empty(
    spark, tmp_path, out
):
    report_path = write_lines(
        tmp_path / "report.txt",
        ["10, 11", "9, 12\t\t", "", "20, 21\t\t5", "3, 4\t\t5, 6"],
    )
    reports.write_top_pairs(spark, report_path, out, k=3)
    assert read_output_lines(f"{out}/final") == [
        "3, 4\t\t2\t[5, 6]",
        "20, 21\t\t1\t[5]",
        "9, 12\t\t0\t[]",
    ]


@pytest.mark.parametrize(
    ("users", "expected"),
    [
        (["3", "1"], EXPECTED_DETAILS),
        (["2", "10"], ["2  10\t[ Ada: Austin, Cy: Camden]"]),
        (["4", "5"], []),
        (["1", "1"], []),
        (["98", "99"], []),
    ],
)
def test_pair_details(friends, profiles, out, tmp_path, users, expected):
    assert main(["pair-details", *users, friends, profiles, out]) == 0
    assert read_output_lines(out) == expected
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "friends.txt",
        "out",
        "profiles.txt",
    ]


def test_common_friends(spark, friends, out, tmp_path):
    requests = [(3, 1), (1, 3), (2, 10), (4, 5), (1, 1), (1, 6), (98, 99), (None, 1)]
    table(spark, "user_a bigint, user_b bigint", requests).write.parquet(
        str(tmp_path / "requests")
    )
    assert main(["common-friends", friends, str(tmp_path / "requests"), out]) == 0
    assert read_output_lines(out) == [
        "1  1\t",
        "1  3\t2,4,10",
        "1  6\t",
        "2  10\t1,3",
        "4  5\t",
    ]


def test_common_friends_preserve_order_across_part_files(
    spark, out, tmp_path, everything_is_hot
):
    lists_path = tmp_path / "lists.txt"
    lists_path.write_text(
        "".join(f"{user}\t100,{user + 200}\n" for user in range(1, 31))
    )
    requests_df = table(
        spark,
        "user_a bigint, user_b bigint",
        [(user + 1, user) for user in range(29, 0, -1)],
    )
    reports.write_common_friends(spark, str(lists_path), requests_df, out)
    assert len(list(Path(out).glob("part-*"))) > 1
    assert read_output_lines(out) == [
        f"{user}  {user + 1}\t100" for user in range(1, 30)
    ]


def test_friend_age_ranking_retains_intermediate_summary(
    friends, profiles, out, everything_is_hot
):
    assert (
        main(
            [
                "friend-age-ranking",
                profiles,
                friends,
                f"{out}/",
                "--as-of",
                "2024-06-15",
            ]
        )
        == 0
    )
    assert read_output_lines(f"{out}_int1") == EXPECTED_SUMMARY
    assert read_output_lines(out) == EXPECTED_RANKING


@pytest.mark.parametrize(
    ("missing", "expected"),
    [
        ("carry", {1: 27.5, 2: 0.0, 3: 43.0, 4: 33.333332, 5: 30.0}),
        ("skip", {1: 38.5, 2: None, 3: 43.0, 4: 33.333332, 5: 28.5}),
    ],
)
def test_friend_age_summary_handles_unknown_friends_duplicates_and_multiline_lists(
    spark, profiles, out, tmp_path, missing, expected
):
    write_lines(
        tmp_path / "lists" / "a.txt",
        ["5\t2", "1\t99,2,98,4", "2\t98,99", "3\t3,4,4,5", "4\t1,2,2", "77\t1"],
    )
    write_lines(tmp_path / "lists" / "b.txt", ["5\t99,3"])
    reports.write_friend_age_summary(
        spark, profiles, str(tmp_path / "lists"), out, AS_OF, missing
    )
    averages = dict(
        rows(read_friend_age_summary(spark, out), "user_id", "avg_friend_age")
    )
    assert averages == expected | {6: None, 10: None, 77: None}


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["shared-friends", "in"],
        ["pair-details", "1", "2", "in", "out"],
        ["friend-age-ranking", "a", "b", "c", "d"],
    ],
)
def test_wrong_argument_count_prints_usage_and_exits_with_code_2(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage:")


@pytest.mark.parametrize(
    "command",
    [
        "shared-friends {friends}",
        "top-pairs {friends}",
        "pair-details 1 3 {friends} {profiles}",
        "friend-age-summary {profiles} {friends}",
        "friend-age-ranking {profiles} {friends}",
        "validate {friends} {profiles}",
        "load-profiles {profiles}",
    ],
)
def test_existing_output_path_is_rejected_and_not_overwritten(
    friends, profiles, out, command
):
    write_lines(Path(out) / "keep.txt", ["keep"])
    assert main([*command.format(friends=friends, profiles=profiles).split(), out]) == 1
    assert [path.name for path in Path(out).iterdir()] == ["keep.txt"]


def test_failed_stage_returns_exit_code_1(friends, tmp_path, capsys):
    input_with_header = write_lines(
        tmp_path / "header.txt", ["user\tfriends", *FRIENDS]
    )
    assert (
        main(
            ["shared-friends", input_with_header, str(tmp_path / "strict"), "--strict"]
        )
        == 1
    )
    assert "malformed id" in capsys.readouterr().err
    assert main(["top-pairs", friends, str(tmp_path / "wrong-input")]) == 1
    assert "not a report line" in capsys.readouterr().err
    assert (
        main(["shared-friends", str(tmp_path / "missing"), str(tmp_path / "no-input")])
        == 1
    )


def test_restart_reuses_completed_reports_and_ignores_partial_output(
    spark, friends, out, tmp_path
):
    profiles_path = str(tmp_path / "arrives-later.txt")
    with pytest.raises(PySparkException):
        write_all_reports(spark, friends, profiles_path, out, (1, 3), AS_OF)
    # Simulate the partial output of a job that crashed mid-write.
    write_lines(
        Path(out) / "pair_details_report" / "attempt-1" / "report" / "part-00000",
        ["1  3\t[ cut o"],
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(out).rglob("*") if path.is_file()
    }

    write_lines(Path(profiles_path), PROFILE_LINES)
    outcomes = write_all_reports(spark, friends, profiles_path, out, (3, 1), AS_OF)
    assert [outcome.reused for outcome in outcomes] == [True, True, False, False]
    assert [read_output_lines(outcome.path) for outcome in outcomes] == [
        EXPECTED_SHARED_FRIENDS,
        EXPECTED_TOP_PAIRS,
        EXPECTED_DETAILS,
        EXPECTED_RANKING,
    ]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )

    other_pair_outcomes = write_all_reports(
        spark, friends, profiles_path, out, (2, 10), AS_OF
    )
    assert [outcome.reused for outcome in other_pair_outcomes] == [
        True,
        True,
        False,
        True,
    ]


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "  shared_friends\n      For every pair of friends, the friends they share."
        in capsys.readouterr().out
    )


def test_query_command_writes_parquet(spark, odd_dir, out):
    assert main(["query", "most_listed_users", odd_dir, out]) == 0
    assert rows(spark.read.parquet(out), "position") == [
        (position,) for position in range(1, 11)
    ]


def test_top_pairs_deduplicate_and_sort_friend_ids(spark, tmp_path):
    lines = ["1, 2\t\t9, 7, 9, 9", "3, 4\t\t8, 6, 5", "5, 6\t\t4, 4, 4, 4, 4", "7, 8"]
    pairs_path = write_lines(tmp_path / "pairs.txt", lines)
    assert main(["top-pairs", pairs_path, str(tmp_path / "top"), "-k", "2"]) == 0
    assert read_output_lines(tmp_path / "top" / "final") == [
        "3, 4\t\t3\t[5, 6, 8]",
        "1, 2\t\t2\t[7, 9]",
    ]


def test_cli_conf_options_are_applied_to_spark_session(spark, tmp_path):
    pairs_path = write_lines(tmp_path / "pairs.txt", ["1, 2\t\t3"])
    conf = {"spark.demo.one": "a=b", "spark.demo.two": ""}
    conf_args = [
        arg for key, value in conf.items() for arg in ("--conf", f"{key}={value}")
    ]
    assert main(["top-pairs", pairs_path, str(tmp_path / "top"), *conf_args]) == 0
    assert {key: spark.conf.get(key) for key in conf} == conf
    with pytest.raises(SystemExit, match="2"):
        main(["top-pairs", pairs_path, str(tmp_path / "other"), "--conf", "no-value"])
