"""A tiny network with every kind of odd row at a high rate. All names and text are made up for the tests."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import at_minute

HUBS = [117, 64, 3, 2**40]
USERS = [*HUBS, -7, 0, 2**63 - 1, -(2**63), *range(200, 240)]

_NAMES = ["Ona", " ona ", "ONA", "Émile", "éMILE", "", None]
_PLACES = ["Velby", "velby", "Ürn", "😀", "ｚ", "", None]
_ADDRESSES = ["1 Oak St", "Unit: 4", '"1, Oak"', "tab\there", "two\nlines", "", None]
_BIRTH_DATES = [
    *(date(1990, 6, day) for day in (1, 2, 14, 15, 16)),
    date(2000, 2, 29),
    date(1900, 1, 1),
    date(2024, 6, 15),
    date(2027, 12, 1),
    None,
]
_FRIEND_LINES = [
    "user_id\tfriends",
    "",
    " \t ",
    ",,,",
    "200",
    "201\t",
    "202\t,",
    "203,",
    "\t200,201",
    "204\t\t200",
    "205\t200,201\tx",
    "206\t200,201,,\t\t",
    " 0207 \t +200 , 0201,-7",
    "208\t[200, -201]",
    '209\t"200,null,201"',
    "210\t200,,201",
    "211\t200,9223372036854775808",
    "212\t200,2 01",
    "213\t200,٣",
    "214\t200,1.5",
    "215\t200, 201",
    "216\t200,201 ",
    "217\t\x0b200",
    "218\t ",
    "u219\t200",
    "117\t64,117,200,200",
]
_PROFILE_LINES = [
    "user_id,first,last,address,city,state,zip,country,username,born",
    "",
    "200,Cut,Off",
    "201,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,",
    '202,Ona,Ash,"1, Oak",Velby,Ost,1,XA,ona,1/2/1990',
    "203,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,1/2/1990,,",
    " 0204 ,,,,,,,,,01/02/1990",
    "x205,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,1/2/1990",
    "206,Ona,Ash,tab\there,Vel: by,Ost,1,XA,ona,2/30/1990",
    "207,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,1990-01-02",
    "208,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,1/2/90",
    "209,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,1/2/1990 ",
    "210,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,10/10/1582",
    "211,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,1/1/0000",
    "212,Ona,Ash,1 Oak St,Velby,Ost,1,XA,ona,12/31/9999",
]

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_TEXT_FIELDS = (
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zip",
    "country",
    "username",
)
_PROFILE = {**dict.fromkeys(_TEXT_FIELDS, _TEXT), "birth_date": pa.date32()}
_LINES = {"line_no": _ID, "file_name": _TEXT, "line_text": _TEXT}
_TIMES = {"changed_at": _TIME, "received_at": _TIME}
SCHEMAS = {
    "friend_lines": _LINES,
    "profile_lines": _LINES,
    "friend_edges": {
        "user_id": _ID,
        "pos": pa.int32(),
        "friend_id": _ID,
        "added_at": _TIME,
    },
    "user_profiles": {"row_no": _ID, "user_id": _ID, **_PROFILE},
    "pair_requests": {
        "request_id": _ID,
        "user_a": _ID,
        "user_b": _ID,
        "requested_at": _TIME,
        "invited": pa.bool_(),
    },
    "friend_changes": {
        "change_id": _ID,
        "user_id": _ID,
        "friend_id": _ID,
        "change_type": _TEXT,
        **_TIMES,
    },
    "profile_changes": {
        "change_id": _ID,
        "user_id": _ID,
        "change_type": _TEXT,
        **_PROFILE,
        **_TIMES,
    },
}


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all seven tables as Parquet files. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_friend_lists(rng: random.Random) -> dict[int, list[int | None]]:
    friend_lists: dict[int, list[int | None]] = {user: [] for user in USERS}
    for (i, a), (j, b) in combinations(enumerate(USERS[:-4]), 2):
        if rng.random() < (0.7 if a in HUBS or i // 7 == j // 7 else 0.02):
            for owner, friend in ((a, b), (b, a)):
                if rng.random() < 0.9:
                    friend_lists[owner].append(friend)
    for user in rng.sample(USERS[:-4], 15):
        friend_lists[user] += rng.choices(
            [user, None, 999, *friend_lists[user][:2]], k=3
        )
    friend_lists[USERS[-4]], friend_lists[USERS[-3]], friend_lists[USERS[-2]] = (
        list(friend_lists[200]),
        friend_lists[117][1:],
        [None],
    )
    return friend_lists


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    friend_lists = _generate_friend_lists(rng)

    def random_user() -> int | None:
        return rng.choice(HUBS[:2] if rng.random() < 0.4 else [*USERS, 998, None, None])

    def random_profile() -> tuple:
        names = (rng.choice(_NAMES), rng.choice(_NAMES[:3]))
        places = rng.choices(_PLACES, [9, 1, 1, 1, 1, 1, 1], k=2)
        return (
            *names,
            rng.choice(_ADDRESSES),
            *places,
            "1",
            None,
            "u",
            rng.choice(_BIRTH_DATES),
        )

    def random_timestamps(minutes: int, step: int) -> tuple:
        minute = rng.randrange(0, minutes, step)
        return at_minute(minute), at_minute(
            minute + rng.choice([0, -5, 60, 61, 9_000, 20_000])
        )

    def with_duplicates(records: list[tuple]) -> list[tuple]:
        all_records = records + rng.sample(records, len(records) // 8)
        return rng.sample(all_records, len(all_records))

    def to_line_records(lines: list[str]) -> list[tuple]:
        shuffled = rng.sample(lines, len(lines))
        return [(3 * i, f"file-{i // 20}.txt", line) for i, line in enumerate(shuffled)]

    friend_types = ["add"] * 6 + ["remove"] * 3 + ["ADD", "mute", None]
    friend_changes = [
        (
            n,
            random_user(),
            random_user(),
            rng.choice(friend_types),
            *random_timestamps(6_000, 120),
        )
        for n in range(400)
    ]
    friend_changes += [
        (400 + n, 117, rng.choice(USERS), "add", *random_timestamps(300, 5))
        for n in range(200)
    ]
    profile_types = ["upsert"] * 4 + ["delete"] * 2 + ["merge", None]
    profile_changes = [
        (
            n,
            random_user(),
            rng.choice(profile_types),
            *random_profile(),
            *random_timestamps(3_000, 100),
        )
        for n in range(120)
    ]
    requests = [
        (
            n,
            random_user(),
            random_user(),
            at_minute(20 * n),
            rng.choice([True, False, None]),
        )
        for n in range(300)
    ]
    edges = [
        (
            user,
            pos // 2 * 3,
            friend,
            rng.choice([None, *(at_minute(-20_000 * n) for n in range(12))]),
        )
        for user, friends in friend_lists.items()
        for pos, friend in enumerate(rng.sample(friends, len(friends)))
    ]
    serialized_friends = {
        user: ",".join(str(f) for f in friends if f is not None)
        for user, friends in friend_lists.items()
    }
    valid_profile_lines = [
        f"{user},N{n},Ash,{n} Oak St,C{n},Ost,1,XA,u,6/{n % 28 + 1}/19{n + 20}"
        for n, user in enumerate(USERS)
    ]
    return write_tables(
        output_dir,
        friend_lines=to_line_records(
            [
                *_FRIEND_LINES,
                *(f"{user}\t{ids}" for user, ids in serialized_friends.items()),
            ]
        ),
        profile_lines=to_line_records(
            [*_PROFILE_LINES, *rng.sample(valid_profile_lines, 30)]
        ),
        friend_edges=with_duplicates(edges),
        user_profiles=[
            (n, user, *random_profile())
            for n, user in enumerate(rng.choices([*USERS, 997], k=90))
        ],
        pair_requests=with_duplicates(requests),
        friend_changes=with_duplicates(friend_changes),
        profile_changes=with_duplicates(profile_changes),
    )
