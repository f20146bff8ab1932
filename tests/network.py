"""A small social network dataset covering data quality edge cases. All data is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithgraph.sources.tables import SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<long>": pa.list_(pa.int64()),
    "timestamp": pa.timestamp("us", "UTC"),
}

START_TIME = datetime(2020, 1, 1, tzinfo=timezone.utc)
USER_IDS = [*range(40), -1, -(2**63), 2**63 - 1, 10**11]

STATES = ["Ohio", "ohio ", " OHIO", "Texas", "Zürich", "Émile", "a:b", "", " ", None]
NAMES = ["Ann", " ann", "Ben", "Zoë", "x;y", "", None]
ADDRESSES = ["1 Oak St", " 1  oak st ", "Unit 5: Bay Rd", "", None]
BIRTH_DATES = [
    *(
        "1/5/1990",
        "01/05/1990",
        " 1/5/1990 noon",
        "12/36/1989",
        "2/30/2000",
        "6/15/1950",
    ),
    *(
        "1/1/2020",
        "2/4/2021",
        "1/7/96",
        "0/0/0",
        "9999/9999/9999",
        "2/29/1984",
        "10/10/1582",
    ),
    *("1/1/19901", "1990-01-05", "١/٥/١٩٩٠", "unknown", "", None),
]

MALFORMED_ADJACENCY_LINES = [
    *(
        "user\tfriends",
        "",
        "  ",
        "\t",
        " \t\t",
        "7",
        "7\t",
        "8\t1\t2",
        "9 1,2",
        "\t1,2",
        "x\t1",
    ),
    *(
        "90\t,",
        "91\tx,1.5,1e3,٣,9223372036854775808,-,+ 1,1\x0b",
        " 092 \t +001 ,,02,\t\t",
    ),
    *("1\t92", "2\t92,92,2", "\x0c3\t4"),
]
MALFORMED_PROFILE_LINES = [
    *("id,first,last,address,city,state,zip,country,user,dob", "", " ,,", "3,Cut,Off"),
    "4,Di,Dunn,4 Fir St,Reno,Nevada,89501,US,di,",
    '5,Hal,Hart,"10 Elm St, Apt 2",Tulsa,Oklahoma,74103,US,hal,3/3/1970',
    " 006 ,Flo,Fox,6 Yew St,Provo,Utah,84601,US,flo,2/4/1921,,",
    "7,,,,,,,,,1/1/1900",
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of ``table_name``."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir``; those missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def _friend_lists(rng: random.Random) -> list[tuple]:
    friendships = [
        *((0, user) for user in USER_IDS[1:]),
        *((1, user) for user in USER_IDS[2::2]),
        *combinations(range(2, 11), 2),
        *combinations(range(60, 65), 2),
        *pairwise([39, 50, 51, 52, 53]),
        *(rng.sample(USER_IDS, 2) for _ in range(45)),
        (70, 71),
    ]
    directed_edges = [rng.choices(USER_IDS, k=2) for _ in range(40)] + [
        (user, 99) for user in USER_IDS[5:35]
    ]
    self_loops = [(0, 0), (3, 3), (72, 72)]
    adjacency: dict[int, list] = {}
    for user, friend in [
        *friendships,
        *(pair[::-1] for pair in friendships),
        *directed_edges,
        *self_loops,
    ]:
        adjacency.setdefault(user, []).append(friend)
    rows = [
        (80, None),
        (81, []),
        (82, [None]),
        (2, None),
        (83, adjacency[4]),
        (84, adjacency[4]),
    ]
    for user, friends in adjacency.items():
        rng.shuffle(friends)
        split_index = rng.choice([len(friends), len(friends) // 2])
        rows += [
            (user, friends[:split_index]),
            (user, [None, *friends[split_index:], friends[0]]),
        ]
    return rows + [(20, adjacency[20])] * 25


def _generate_profile(rng: random.Random) -> tuple:
    names = (rng.choice(NAMES), rng.choice(["Ames", "AMES ", "Ames", None]))
    address = (
        rng.choice(ADDRESSES),
        rng.choice(["Reno", "RENO", "Reno", None]),
        rng.choice(STATES),
    )
    return (
        *names,
        *address,
        "02108",
        rng.choice(["US", " us", None]),
        None,
        rng.choice(BIRTH_DATES),
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    """Pick from a small set of timestamps so that ties and exact one-day gaps are common."""
    return START_TIME + timedelta(
        days=rng.choice([0, 1, 2, 9]), hours=rng.choice([0, 5, 23])
    )


def _build_delivery_log(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Add IDs, arrival times and duplicate deliveries. Each record must end with its event time."""
    delays = [timedelta(), timedelta(days=1), timedelta(days=1, microseconds=1)]
    rng.shuffle(records)
    rows = [
        (record_id, *row, row[-1] + rng.choice(delays))
        for record_id, row in enumerate(records)
    ]
    rows += rng.sample(rows, len(rows) // 6) + rows[:1] * 25
    rng.shuffle(rows)
    return rows


def _generate_events(rng: random.Random) -> list[tuple]:
    event_types = ["add"] * 7 + ["remove"] * 3 + ["ADD", "mute", None]
    edges = [rng.choices(USER_IDS[:24], k=2) for _ in range(260)]
    edges += (
        [(0, 1), (1, 0)] * 30 + [(5, None)] * 4 + [(500, 501), (501, 500), (70, 71)] * 2
    )
    records = [
        (*edge, rng.choice(event_types), _generate_timestamp(rng)) for edge in edges
    ]
    records += [(71, 70, "remove", START_TIME + timedelta(days=9))]
    # Two bursts of adds at five-minute intervals; one extra microsecond splits the second burst.
    for user, extra_gap in [(30, timedelta()), (31, timedelta(microseconds=1))]:
        event_times = [
            START_TIME + timedelta(minutes=5 * n) + extra_gap * (n > 10)
            for n in range(14)
        ]
        records += [
            (user, rng.choice(USER_IDS[:9]), "add", event_time)
            for event_time in event_times
        ]
    return _build_delivery_log(rng, records)


def _number_lines(rng: random.Random, lines: list[str]) -> list[tuple]:
    rng.shuffle(lines)
    rows = [
        (3 * index + 1, f"part-{index // 50}.txt", line)
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table."""
    rng = random.Random(7)
    friend_lists = _friend_lists(rng)
    duplicate_profile = (
        "Ann",
        "Ames",
        "1 Oak St",
        "Reno",
        "Ohio",
        "02108",
        "US",
        None,
        "1/5/1990",
    )
    profiles = [
        (user, *_generate_profile(rng))
        for user in [*USER_IDS[:3], *USER_IDS[8:], 60, 61, 70, 99, 700]
    ]
    profiles += [(user, *duplicate_profile) for user in (3, 4, 5, 83, 71)]
    requested_pairs = [
        rng.choices([*USER_IDS, 50, 51, 53, 60, 99, 900, None], k=2) for _ in range(150)
    ]
    requested_pairs += (
        [(0, 1), (1, 0)] * 15
        + [(user, 0) for user in USER_IDS]
        + [(3, 3), (51, 0), (52, 39)]
    )
    updated_users = [rng.choice([*USER_IDS, 700, 800]) for _ in range(60)] + [2] * 25
    updates = [
        (user, rng.random() < 0.3, *_generate_profile(rng), _generate_timestamp(rng))
        for user in updated_users
    ]
    updates += [
        (3, False, *duplicate_profile, START_TIME),
        (3, False, *duplicate_profile, START_TIME),
    ]

    def to_csv_line(values: list) -> str:
        return ",".join("" if value is None else str(value) for value in values)

    adjacency_lines = [
        f"{user}\t{to_csv_line(friends)}"
        for user, friends in _friend_lists(rng)
        if friends
    ]
    return {
        "adjacency_lines": _number_lines(
            rng, adjacency_lines + MALFORMED_ADJACENCY_LINES
        ),
        "profile_lines": _number_lines(
            rng,
            [*map(to_csv_line, profiles + profiles[:1] * 25), *MALFORMED_PROFILE_LINES],
        ),
        "friend_lists": friend_lists,
        "user_profiles": profiles,
        "pair_requests": _build_delivery_log(
            rng, [(*pair, _generate_timestamp(rng)) for pair in requested_pairs]
        ),
        "friend_events": _generate_events(rng),
        "profile_updates": _build_delivery_log(rng, updates),
        "account_reviews": [
            (u, rng.choice([True, False, None]), START_TIME) for u in [*USER_IDS, 600]
        ],
    }
