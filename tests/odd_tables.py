"""Edge-case rows for every input table. All IDs and malformed lines are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

MIDNIGHT = datetime(2025, 2, 1, tzinfo=UTC)
WEEK = timedelta(days=7)
MICROSECOND = timedelta(microseconds=1)

# These IDs sort in opposite orders as UTF-8 bytes and as UTF-16 code units.
NON_ASCII_IDS = ["\uff5a", "\U0001f35c"]
ODD_IDS = [
    "user_id",
    " ",
    "#x",
    '"q"',
    "a\\",
    "x10",
    "x2",
    "X2",
    "y" * 1500,
    *NON_ASCII_IDS,
]

INVALID_ROWS = [
    (None, "b", 3.0),
    ("", None, math.nan),
    ("only-bad", "", 3.0),
    ("only-bad", "x2", None),
    ("x2", "x10", math.nan),
    ("x2", "only-bad", -math.inf),
]

# Ratings between edge-case IDs. Some are out of range or not exactly representable as doubles.
ODD_MATRIX = [
    (user, business, [3.3, 0.1, 5.0, -1.0, 3.3, 10.0, 2.5][(u * u + 3 * b + u * b) % 7])
    for u, user in enumerate(ODD_IDS)
    for b, business in enumerate(ODD_IDS)
    if (u + 2 * b) % 3
]

ODD_RATINGS = [
    *ODD_MATRIX,
    *[("constant", business, 3.3) for business in ODD_IDS],
    *[("repeater", "x2", stars) for stars in (1.0, 1.0, 5.0, 2.0)],
    ("with,comma", "with\nbreak", 4.0),
    ("islander", "island", 0.0),
    *INVALID_ROWS,
]

ODD_REQUESTS = [
    *[(user, business, 4.0) for user in ODD_IDS for business in ODD_IDS[::2]],
    *[("x2", "x10", 5.0)] * 3,
    ("with,comma", "x2", 2.0),
    ("x2", "with\nbreak", 2.0),
    ("constant", "island", 1.0),
    ("nobody", "nowhere", 3.0),
    *INVALID_ROWS,
]

ODD_LINES = [
    "",
    "   ",
    "x2",
    "x2,x10",
    "x2,x10,",
    ",x10,3",
    "x2,,3",
    "x2;x10;3",
    "user_id,business_id,stars",
    "user_id, business_id, Stars",
    *[
        f"x2,x10,{invalid}"
        for invalid in ("nan", "inf", "1e999", "4d", "0x1p2", "\t4", "4 ", "\u0664")
    ],
    *[f"x2,X2,{valid}" for valid in (" +4.0e0 ", ".5", "5.", "-1", "3,extra,fields")],
    *[f"{user},{business},{stars}" for user, business, stars in ODD_MATRIX],
]

# Covers duplicate, empty and null tags, similar but distinct cities, and ties at the top-10 cutoff.
ODD_TAGS = ["Tea", "Tea", "", None, "tea"]
ODD_ATTRIBUTES = [
    ("x2", "Outdated", ["Gone"], 1),
    *[
        (entity_id, "Oddtown", ODD_TAGS[: 1 + i % 5], 99)
        for i, entity_id in enumerate(ODD_IDS)
    ],
    *[
        (f"unrated{i}", "Oddtown", ["Tea", *NON_ASCII_IDS][: 1 + i // 14], 2)
        for i in range(32)
    ],
    *[
        (f"away{i}", city, ["Tea"], None)
        for i, city in enumerate([None, "", "", "ODDTOWN"])
    ],
    *[
        (entity_id, "Oddtown", tags, 3)
        for entity_id, tags in [(None, ["Tea"]), ("", ["Tea"]), ("bare", [])]
    ],
]

ODD_ROWS = {
    "ratings": [(*row, None) for row in ODD_RATINGS],
    "requests": [(*row, MIDNIGHT) for row in ODD_REQUESTS]
    + [("x2", "x10", None, None), ("x2", "x10", 3.0, MIDNIGHT - MICROSECOND)],
    "rating_feed": [
        *[
            ("x2", "x10", 2.0, MIDNIGHT + delay)
            for delay in (
                -MICROSECOND,
                0 * MICROSECOND,
                WEEK,
                WEEK + MICROSECOND,
                WEEK + MICROSECOND,
            )
        ],
        ("x2", "x10", 1.0, None),
        ("newcomer", "x2", 4.0, None),
        ("newcomer", "x2", 5.0, None),
        *[(*row, MIDNIGHT) for row in INVALID_ROWS],
    ],
    "rating_lines": [(line,) for line in ODD_LINES],
    "request_lines": [(line,) for line in ODD_LINES],
    "score_lines": [(line,) for line in [*ODD_LINES, "user_id", "never,requested,3"]],
    "businesses": ODD_ATTRIBUTES,
    "users": [*ODD_ATTRIBUTES, ("constant", "Oddtown", None, None)],
}


def write_with_odd_rows(source_dir, target_dir):
    """Copy each table, appending its edge-case rows and randomizing the row order."""
    for name, rows in ODD_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        keys = count(max(table.column(0).to_pylist()) + 1, 7)
        records = [
            dict(zip(table.column_names, (key, *row))) for key, row in zip(keys, rows)
        ]
        if name == "rating_feed":
            records += records[::2]
        table = pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)])
        shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
        pq.write_table(shuffled, target_dir / f"{name}.parquet")
