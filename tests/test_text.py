"""Reading, checking and writing the two text formats. The lines, sound and corrupted, are made up for the tests."""

from __future__ import annotations

import gzip
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kithgraph.cli import main
from kithgraph.functions.dates import age_on, next_birthday
from kithgraph.queries.inputs import Inputs
from kithgraph.sources.friend_text import read_adjacency
from kithgraph.sources.lines import number_lines, read_lines
from kithgraph.sources.profile_text import read_profiles
from tests.builders import rows, read_output_lines, session_settings, table, write_lines

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "0",
}


def make_profile_line(
    user_id: object, first_name: str = "Ona", born: str = "1/2/1990"
) -> str:
    return f"{user_id},{first_name},Ash,1 Oak St,Velby,Ost,1,XA,ona,{born}"


def test_lines_are_numbered_in_file_name_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(150)]
    for file_name, file_lines in {
        "a b.txt": lines[:3],
        "b.txt": lines[3:140],
        "c.txt": lines[140:],
    }.items():
        write_lines(tmp_path / file_name, file_lines)
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert rows(
            number_lines(read_lines(spark, str(tmp_path))), "line_no", "line_text"
        ) == list(enumerate(lines, 1))


def test_profile_deduplication_keeps_last_valid_line_across_files_and_splits(
    spark, tmp_path
):
    write_lines(
        tmp_path / "a.txt",
        [make_profile_line(user_id, f"a{i}") for i in range(20) for user_id in (1, 2)],
    )
    write_lines(
        tmp_path / "b.txt",
        [make_profile_line("01", "last"), make_profile_line(2, "no date", born="")],
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert rows(read_profiles(spark, str(tmp_path)), "user_id", "first_name") == [
            (1, "last"),
            (2, "a19"),
        ]


def test_strict_mode_fails_only_on_malformed_ids(spark, tmp_path):
    friends_path = write_lines(
        tmp_path / "friends", ["", " \t", "1\t2,3\tthird field", "x\ty\tz", "4\t5,,"]
    )
    assert rows(read_adjacency(spark, friends_path, strict=True)) == [(4, [5])]
    profiles_path = write_lines(
        tmp_path / "profiles", ["", "x,too,few", make_profile_line(1, born="2/30/1990")]
    )
    assert rows(
        read_profiles(spark, profiles_path, strict=True), "user_id", "birth_date"
    ) == [(1, None)]

    with pytest.raises(PySparkException, match="malformed id"):
        read_adjacency(
            spark, write_lines(tmp_path / "bad-friends", ["1\t[3, 4]"]), strict=True
        ).collect()
    with pytest.raises(PySparkException, match="malformed id"):
        read_profiles(
            spark,
            write_lines(tmp_path / "bad-profiles", [make_profile_line("u1")]),
            strict=True,
        ).collect()


@pytest.mark.parametrize("line", ["1\t2,x", "u1\t2", "u1", "7\t1,,2"])
def test_strict_mode_is_not_bypassed_by_downstream_filters(spark, tmp_path, line):
    friends_path = write_lines(tmp_path / "friends", [line])
    profiles_path = write_lines(tmp_path / "profiles", [make_profile_line(1)])
    assert (
        main(["shared-friends", friends_path, str(tmp_path / "shared"), "--strict"])
        == 1
    )
    is_recoverable = line == "1\t2,x"
    assert main(
        [
            "pair-details",
            "1",
            "2",
            friends_path,
            profiles_path,
            str(tmp_path / "details"),
            "--strict",
        ]
    ) == (not is_recoverable)


def test_sanitize_repairs_friend_lists_but_not_user_ids(spark, tmp_path):
    friends_path = write_lines(
        tmp_path / "friends", ["1\t[3, -4]", "2\t3,null,4", "u3\t4", "4\tnobody"]
    )
    assert rows(read_adjacency(spark, friends_path, sanitize=True)) == [
        (1, [3, 4]),
        (4, []),
    ]


def test_long_line_in_gzip_file_is_not_truncated(spark, tmp_path):
    friend_ids = list(range(2**40, 2**40 + 100_000))
    (tmp_path / "friends.txt.gz").write_bytes(
        gzip.compress(f"1\t{','.join(map(str, friend_ids))}\r\n2\t1".encode())
    )
    assert rows(read_adjacency(spark, str(tmp_path), strict=True)) == [
        (1, friend_ids),
        (2, [1]),
    ]


@pytest.mark.parametrize(
    ("born", "day", "age", "birthday"),
    [
        (date(2000, 2, 29), date(2023, 2, 28), 22, date(2023, 3, 1)),
        (date(2000, 2, 29), date(2023, 3, 1), 23, date(2023, 3, 1)),
        (date(2000, 2, 29), date(2023, 3, 2), 23, date(2024, 2, 29)),
        (date(2024, 12, 1), date(2024, 6, 15), -1, date(2024, 12, 1)),
    ],
)
def test_leap_day_and_future_birth_dates(spark, born, day, age, birthday):
    people_df = table(spark, "born date", [(born,)])
    result_df = people_df.select(
        age_on(F.col("born"), day), next_birthday(F.col("born"), day)
    ).toDF("age", "birthday")
    assert rows(result_df) == [(age, birthday)]


def test_validation_quarantines_raw_lines_and_reports_counts_per_file(spark, tmp_path):
    friends_path = write_lines(
        tmp_path / "friends", ["1\t2", " ", "1\t2\t3", "1\t2,x,"]
    )
    profiles_path = write_lines(
        tmp_path / "profiles",
        [
            make_profile_line(1),
            make_profile_line(2),
            make_profile_line(3, born="13/1/1990"),
        ],
    )
    assert main(["validate", friends_path, profiles_path, str(tmp_path / "out")]) == 0
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).drop("file_name")
    ) == [
        ("friend_lines", 2, "blank", " "),
        ("friend_lines", 3, "field_count", "1\t2\t3"),
        ("friend_lines", 4, "bad_id", "1\t2,x,"),
        ("profile_lines", 3, "bad_date", make_profile_line(3, born="13/1/1990")),
    ]
    counts_df = spark.read.parquet(str(tmp_path / "out" / "file_counts")).drop(
        "file_name"
    )
    assert rows(counts_df) == [("friend_lines", 4, 1, 3), ("profile_lines", 3, 2, 1)]


def test_import_pair_report_handles_lines_with_and_without_friend_lists(
    spark, tmp_path
):
    report_path = write_lines(
        tmp_path / "report", ["1, 2", "3, 4\t\t", "-5, 6\t\t9, 7, 9"]
    )
    assert main(["import-pair-report", report_path, str(tmp_path / "table")]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "table"))) == [
        (-5, 6, 7, 2),
        (-5, 6, 9, 2),
    ]


def test_friend_lists_round_trip_through_export_and_load(
    spark, odd_dir, tmp_path, everything_is_hot
):
    export_dir = str(tmp_path / "text")
    loaded_dir = str(tmp_path / "loaded")
    table_paths = [
        f"{odd_dir}/friend_edges.parquet",
        f"{odd_dir}/user_profiles.parquet",
    ]
    assert main(["export-friend-lists", *table_paths, export_dir]) == 0
    user_ids = [int(line.split("\t")[0]) for line in read_output_lines(export_dir)]
    assert user_ids == sorted(set(user_ids))

    assert main(["load-friend-lists", export_dir, loaded_dir, "--strict"]) == 0
    entries = rows(Inputs(spark, odd_dir).network.entries)
    expected = [
        (
            user_id,
            [friend_id for owner_id, _, friend_id in entries if owner_id == user_id],
        )
        for user_id in user_ids
    ]
    assert rows(spark.read.parquet(loaded_dir)) == expected


def test_every_profile_is_exported_losslessly_or_rejected(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "export-profiles",
                f"{odd_dir}/user_profiles.parquet",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    exported_df = read_profiles(spark, str(tmp_path / "out" / "lines"), strict=True)
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "held_back"))
    assert set(rows(rejected_df, "outcome")) == {("no_birth_date",), ("separator",)}
    assert rows(exported_df.union(rejected_df.drop("outcome")).fillna("")) == rows(
        Inputs(spark, odd_dir).profiles.fillna("")
    )
