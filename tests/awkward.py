"""Small edge-case versions of all input tables, with nulls, ties, duplicates, hot keys and malformed lines.

All data, including the corrupted text, is synthetic.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa

from fitloom.plans.inputs import SUBSCRIBER_CSV, WINE_CSV

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
LINE_COLUMNS = {
    "line_id": pa.int64(),
    "file_name": pa.string(),
    "line_text": pa.string(),
}
PROFILE_COLUMNS = {
    "record_id": pa.int64(),
    "profile_id": pa.int64(),
    "gender": pa.string(),
}
RATING_COLUMNS = {
    "rating_id": pa.int64(),
    "user_id": pa.int64(),
    "profile_id": pa.int64(),
    "rating": pa.float64(),
    "rated_at": pa.timestamp("us"),
}

# The last two 64-bit IDs collide with members 1 and 7 in their low 32 bits.
MEMBERS = [*range(1, 57), -3, 2**63 - 1, 2**32 + 1, 2**40 + 7]
HOT_USER, HOT_PROFILE = 13, 7

BOUNDARY_INT_FIELDS = [
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775807",
    "9223372036854775808",
]
EDGE_CASE_FIELDS = [
    *(
        "",
        " ",
        "7",
        " 7\t",
        "+7",
        "-0",
        "007",
        "7.",
        ".5",
        "-.5",
        ".",
        "12.0",
        "4.2e-2",
        "1E3",
        "1e",
        "1e999",
    ),
    *(*BOUNDARY_INT_FIELDS, "0" * 30 + "1"),
    *(
        "NaN",
        "inf",
        "Infinity",
        "8d",
        "8f",
        "0x1p3",
        "1_000",
        "7 7",
        "--7",
        "٧",
        " 7",
        "7\x0b",
        "7\n",
        "?",
    ),
    *("true", "FALSE", " true", "t", "falſe", "Yes"),
    *(
        '"7"',
        '" 7 "',
        '""',
        ' "7"',
        '"7" ',
        '"7',
        '7"',
        '"a""b"',
        '"a,b"',
        '"a;b"',
        '","',
        "1,5",
        "1;5",
    ),
]
JUNK_LINES = [
    "",
    " \t ",
    "# ümlö žane",
    "é" * 30_000,
    "," * 30_000,
    '"",' * 10_000,
    " " * 30_000 + "x",
]


def make_arrow_table(records, columns) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, record)) for record in records], pa.schema(columns)
    )


def make_line_table(files: dict[str, list[str]]) -> pa.Table:
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return make_arrow_table(
        [(line_id, *line) for line_id, line in enumerate(lines, 1)], LINE_COLUMNS
    )


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(5)
    tables = {
        "subscribers": _make_subscribers(rng, 400),
        "subscribers_final": _make_subscribers(rng, 120),
        "wines": _make_wines(rng),
        "ratings": _ratings(rng),
        "profiles": _make_profiles(rng),
        "seekers": _make_requests(),
        "served_predictions": _make_served_predictions(),
        "flowers": _make_flowers(rng),
        **_make_line_tables(rng),
    }
    return {
        name: table.take(rng.sample(range(len(table)), len(table)))
        for name, table in tables.items()
    }


def _make_subscriber(rng) -> dict:
    row = {name: rng.randrange(8) for name in SUBSCRIBER_CSV.columns}
    row.update(
        state_code=rng.choice(["QA", "QA", "qa", "QA ", "", "Ünï"]),
        area_code=408,
        intl_charge=0.1,
    )
    row.update(
        international_plan=rng.choice(["Yes", "No"]),
        voice_mail_plan=rng.choice(["Yes", "No"]),
    )
    row.update(
        day_minutes=rng.choice([0.0, -0.0, 175.0, 175.1, 280.0, 280.1]),
        night_minutes=1e6 + rng.random(),
    )
    row.update(
        day_charge=row["day_minutes"] * -0.17,
        eve_charge=row["eve_minutes"],
        night_charge=row["eve_minutes"],
    )
    row["churn"] = (row["international_plan"] == "No" and row["service_calls"] > 3) != (
        rng.random() < 0.05
    )
    return row


def _make_wine(rng) -> dict:
    row = {name: round(rng.uniform(0, 2), 1) for name in WINE_CSV.columns}
    row.update(density=0.9971, alcohol=rng.choice([0.1, 9.0, 11.0, 13.0, 120.0]))
    row["quality"] = (
        rng.choice([5, 6, 6, 7]) if row["alcohol"] < 10 else rng.choice([6, 7, 8])
    )
    return row


def _make_dirty_table(rng, records: list[dict], key: str, columns) -> pa.Table:
    """Corrupt one value in every fifth row, duplicate the first row to fill a third of the table, and add unique keys."""
    invalid_values = {
        "string": [None, "yes", "No ", ""],
        "double": [None, nan, inf, -inf],
    }
    for record in records[1::5]:
        name = rng.choice(list(columns))
        record[name] = rng.choice(invalid_values.get(columns[name], [None]))
    records += [records[0]] * (len(records) // 2)
    types = {
        key: pa.int64(),
        **{name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()},
    }
    return make_arrow_table(
        [(index * 3 - 7, *record.values()) for index, record in enumerate(records)],
        types,
    )


def _make_subscribers(rng, n_rows: int) -> pa.Table:
    return _make_dirty_table(
        rng,
        [_make_subscriber(rng) for _ in range(n_rows)],
        "row_id",
        SUBSCRIBER_CSV.columns,
    )


def _make_wines(rng) -> pa.Table:
    wines = [_make_wine(rng) for _ in range(400)]
    for position, rare_quality in {2: 3, 3: 10, 4: -1, 5: 250}.items():
        wines[position]["quality"] = rare_quality
    return _make_dirty_table(rng, wines, "sample_id", WINE_CSV.columns)


def _make_rating(rng) -> tuple[int, int, float]:
    user = HOT_USER if rng.random() < 1 / 3 else rng.choice(MEMBERS)
    profile = HOT_PROFILE if rng.random() < 1 / 3 else rng.choice(MEMBERS)
    return (
        user,
        profile,
        1.0 + user % 3 * (profile % 3) + profile % 5 + rng.choice([0, 0.5]),
    )


def _ratings(rng) -> pa.Table:
    start = datetime(2025, 5, 27, 23, 59, 50)
    june = datetime(2025, 6, 1)
    ratings = [
        (*_make_rating(rng), start + timedelta(rng.randrange(6), rng.randrange(20)))
        for _ in range(1500)
    ]
    cold_start_pairs = [
        (900, 2),
        (900, 3),
        (900, 3),
        (901, 950),
        (2, 951),
        (902, 4),
        (903, 903),
    ]
    ratings += [
        (*pair, 6.0, june + timedelta(seconds=6 if pair[0] != 902 else 0))
        for pair in cold_start_pairs
    ]
    ratings += [
        (None, 1, 5.0, june),
        (1, None, 5.0, june),
        (1, 2, 5.0, None),
        (904, 1, 0.0, start),
    ]
    ratings += [(1, 2, value, june + timedelta(9)) for value in (None, nan, inf)]
    records = [(rating_id, *rating) for rating_id, rating in enumerate(ratings, -70)]
    return make_arrow_table(
        records + rng.sample(records, 60) + [records[3]] * 700, RATING_COLUMNS
    )


def _make_served_predictions() -> pa.Table:
    rng = random.Random(7)
    served = [
        (*_make_rating(rng)[:2], rng.choice([1.0, 5.5, 5.5, 11.0, None, nan, inf]))
        for _ in range(2000)
    ]
    columns = dict.fromkeys(["prediction_id", "user_id", "profile_id"], pa.int64()) | {
        "predicted": pa.float64()
    }
    return make_arrow_table(
        [(i, *row) for i, row in enumerate([*served, (None, 1, 5.0), (1, None, 5.0)])],
        columns,
    )


def _make_profiles(rng) -> pa.Table:
    entries = [(member, rng.choice("FFMMU")) for member in MEMBERS[2:] * 2] + [
        (HOT_PROFILE, "F")
    ] * 60
    entries += [
        (None, "F"),
        (5, None),
        (6, "f"),
        (8, " F"),
        (9, ""),
        (10, "♀"),
        (777, "F"),
        (951, "F"),
    ]
    return make_arrow_table(
        [(record_id, *entry) for record_id, entry in enumerate(entries)],
        PROFILE_COLUMNS,
    )


def _make_requests() -> pa.Table:
    requests = [
        (1, "F"),
        (1, "F"),
        (HOT_USER, "M"),
        (HOT_PROFILE, "F"),
        (2**32 + 1, "U"),
        (2, "♀"),
        (10, "♀"),
        (3, ""),
    ]
    requests += [
        (4, "any"),
        (4, None),
        (None, "F"),
        (99_999, "M"),
        (900, "F"),
        (904, "M"),
    ]
    columns = {
        "request_id": pa.int64(),
        "user_id": pa.int64(),
        "wanted_gender": pa.string(),
    }
    return make_arrow_table(
        [(request_id, *request) for request_id, request in enumerate(requests, 1)],
        columns,
    )


def _make_point(rng) -> list[float]:
    center = rng.choice([(5, 3.4, 1.5, 0.3), (6, 2.8, 4.2, 1.3), (6.4, 3, 4.6, 1.5)])
    return [round(x + rng.gauss(0, 0.15), 1) for x in center]


def _make_flowers(rng) -> pa.Table:
    species_names = ["velmora", "Velmora", "velmora ", "", None]
    points = [(_make_point(rng), rng.choice(species_names)) for _ in range(200)] + [
        ([4.0, 3.0, 1.0, 0.1], None)
    ] * 100
    points += [([7.1, 3.1, 5.9, 2.2], name) for name in ("\U0001f33c", "ａ")]
    invalid = [
        None,
        [],
        [1, 2, 3],
        [1, 2, 3, 4, 5],
        [1, None, 3, 4],
        [1, 2, nan, 4],
        [1, 2, 3, inf],
        [-inf, 2, 3, 4],
    ]
    points += [(coords, "velmora") for coords in invalid]
    columns = {
        "point_id": pa.int64(),
        "coords": pa.list_(pa.float64()),
        "species": pa.string(),
    }
    return make_arrow_table(
        [(point_id, *point) for point_id, point in enumerate(points)], columns
    )


def _make_lines(records, separator: str, positions) -> list[str]:
    """Format records as lines, adding edge-case variants of the first at each position, plus malformed lines."""
    rows = [[str(value) for value in record] for record in records]
    first = rows[0]
    rows += [
        [*first[:position], value, *first[position + 1 :]]
        for position in positions
        for value in EDGE_CASE_FIELDS
    ]
    rows += [
        first[:-1],
        [*first, ""],
        [*first, "x"],
        [f'"{field}"' for field in first],
        first[:1],
    ]
    return [separator.join(row) for row in rows] + [
        f" {separator.join(first)}\t",
        *JUNK_LINES,
    ]


def _make_line_tables(rng) -> dict[str, pa.Table]:
    subscribers = _make_lines(
        [_make_subscriber(rng).values() for _ in range(300)], ",", (0, 1, 6, 19)
    )
    wines = _make_lines([_make_wine(rng).values() for _ in range(300)], ";", (0, 11))
    ratings = _make_lines([_make_rating(rng) for _ in range(900)], ",", (0, 1))
    # Ratings in the billions would dominate any least-squares fit, so they are tested separately.
    ratings += [
        f"1,2,{value}" for value in EDGE_CASE_FIELDS if value not in BOUNDARY_INT_FIELDS
    ]
    genders = _make_lines(
        [(rng.choice(MEMBERS), rng.choice("FFMMU")) for _ in range(150)], ",", (0, 1)
    )
    flowers = _make_lines(
        [(*_make_point(rng), "velmora") for _ in range(200)], ",", (0, 4)
    )
    header = ",".join(["State", *(f"Column {index}" for index in range(19))])
    wine_header = ";".join(f'"{name.replace("_", " ")}"' for name in WINE_CSV.columns)
    return {
        "churn_lines": make_line_table(
            {
                "train-1.csv": [
                    header,
                    *subscribers[:200],
                    header,
                    "State",
                    '"State",1',
                    "Stateside",
                ],
                "train-2.csv": [*subscribers[250:], header],
                "final-1.csv": [header, *subscribers[200:250]],
                "Train no header.csv": subscribers[:3],
                "bad header.csv": ['State,"a', header, *subscribers[:3]],
                "narrow.csv": [
                    '"State",a b,"c,d",,e',
                    "1,2147483648,true,,1.5",
                    "2,3,FALSE,,1e3",
                    "x,y",
                ],
                "one column.csv": ["State", "", " ", "7"],
                "only header.csv": [header],
            }
        ),
        "wine_lines": make_line_table(
            {"a.csv": [wine_header, *wines[:200]], "b.csv": [wine_header, *wines[200:]]}
        ),
        "rating_lines": make_line_table(
            {"a.dat": ratings[:500], "b.dat": ratings[500:]}
        ),
        "gender_lines": make_line_table(
            {
                "a.dat": genders[:50],
                "b.dat": [*genders[50:], "0056, F", "55,", "54,M ,x"],
            }
        ),
        "flower_lines": make_line_table(
            {
                "a.csv": [
                    "sepallength,b,c,d,e",
                    *flowers,
                    "1,2,3,4,see sepallength",
                    "SEPALLENGTH,b,c",
                ],
                "b.csv": ["1,2,3,x", "1,2,3,4,5,x", "1,", "1," * 10_000],
            }
        ),
    }
