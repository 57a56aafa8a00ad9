"""Generators for two small test datasets: one of mostly edge-case rows and one of empty tables.

All data is synthetic, including the deliberately malformed timestamps and messages.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.frames import write_rows
from tillway.sales.queries import RAW_SALES_DELTA, RAW_SALES
from tillway.shop.queries import TRANSACTIONS
from tillway.trips.queries import TRIP_MESSAGES, TRIPS
from tillway.trips.schema import TRIP_MESSAGE

NAN = float("nan")
START = datetime(2025, 12, 16, 23, tzinfo=timezone.utc)

NAMES = [
    None,
    "",
    " ",
    "Teluvara",
    "teluvara",
    "Teluvara ",
    "Photo/Video",
    "Café",
    "Café",
    "～",
    "\U0001f695",
    'a, "b"',
    "007",
    "50%2F50",
    "x=y",
    "{a}*",
    "back\\slash\\",
    "two\nlines",
    "__HIVE_DEFAULT_PARTITION__",
    "long " * 400,
]
BAD_DATES = [
    None,
    "",
    "2024-1-5",
    "2024/01/05",
    "2024-02-30",
    " 2024-01-05",
    "2024-01-05 00:00:00",
]
BAD_TIMES = [
    None,
    "",
    "soon",
    "16/12/2025 23:00:00",
    "1765926000",
    "2025-12-16 25:00:00",
    "2025",
]
TIME_FORMATS = [
    *["%Y-%m-%d %H:%M:%S"] * 6,
    "%Y-%m-%dT%H:%M:%SZ",
    " %Y-%m-%dT%H:%M:%S.250 ",
    "%Y-%m-%d %H:%M:%S+07:00",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d",
]


def _add_duplicates_and_skew(
    rng: random.Random, rows: list[tuple], hot_row: tuple
) -> list[tuple]:
    """Duplicate 10% of the rows, repeat ``hot_row`` to make up a third of the result, and shuffle."""
    skewed_rows = rows + rng.sample(rows, len(rows) // 10)
    skewed_rows += [hot_row] * (len(skewed_rows) // 2)
    rng.shuffle(skewed_rows)
    return skewed_rows


def generate_edge_case_sales(seed: int, n_rows: int = 900) -> list[tuple]:
    rng = random.Random(seed)
    dates = [
        "2023-12-31",
        "2024-01-05",
        "2024-02-29",
        f"2024-04-{seed + 1:02}",
    ] * 6 + BAD_DATES
    rows = [
        (
            rng.choice([None, "", *(f"T{n}" for n in range(20))]),
            rng.choice(
                [None, "", " C1", f"new-{seed}", *(f"C{n}" for n in range(40 // seed))]
            ),
            rng.choice(NAMES),
            rng.choice(NAMES),
            rng.choice([None, NAN, 0.0, -2.5, *[0.25, 10.0, 99.5] * 5]),
            rng.choice([None, 0, -1, 2**31 - 1, *[1, 2, 3] * 5]),
            rng.choice(dates),
        )
        for _ in range(n_rows)
    ]
    return _add_duplicates_and_skew(
        rng, rows, ("T1", "C1", "Lamp", "Photo/Video", 8.5, 2, "2024-01-05")
    )


def _random_event_and_arrival_times(rng: random.Random) -> tuple[str | None, datetime]:
    hour_start = START + timedelta(hours=rng.choice([0, 1, 3, 13, 26]))
    event_time = hour_start + timedelta(seconds=rng.randrange(0, 900, 5))
    delay_seconds = rng.choice([-60, -0.5, 0, 0, 1, 2, 3, 600, 600.5, 601, 50_000])
    raw_timestamp = (
        rng.choice(BAD_TIMES)
        if rng.random() < 0.1
        else f"{event_time:{rng.choice(TIME_FORMATS)}}"
    )
    return raw_timestamp, event_time + timedelta(seconds=delay_seconds)


def generate_edge_case_transactions() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, -1, 2**40, *range(12)]),
            rng.choice(NAMES),
            rng.choice([None, NAN, 0.0, -40.5, 10.0, 10.0, 250.25]),
            rng.choice(NAMES + ["Teluvara"] * 5),
            *_random_event_and_arrival_times(rng),
        )
        for _ in range(700)
    ]
    rows.append((None, "unpriced", NAN, "Nowhere", "soon", START))
    rows.append((None, None, None, None, None, START))
    return _add_duplicates_and_skew(
        rng, rows, (1, "Lamp", 8.5, "007", "2025-12-17 00:00:10", START)
    )


def generate_edge_case_trips() -> list[tuple]:
    rng = random.Random(4)
    fares = [None, 0, -5, 80_000, 80_001, 100_000, 100_001, *range(20_000, 30_000, 250)]
    rows = [
        (
            rng.choice([None, "", *(f"TRIP-{n}" for n in range(600))]),
            rng.choice(NAMES[:6] + ["Cab", "Coach"] * 4),
            rng.choice(NAMES + ["Teluvara"] * 8),
            rng.choice([None, NAN, float("inf"), 0.0, -1.0, *[1.5, 4.0, 12.25] * 4]),
            rng.choice(fares),
            *_random_event_and_arrival_times(rng),
        )
        for _ in range(1400)
    ]
    rows += [
        ("TRIP-big", "Cab", "007", 3.0, 2**31 - 1, "2025-12-17 00:00:00", START)
    ] * 2
    rows.append((None, None, "Nowhere", None, None, "2025-12-18 01:20:00", START))
    rows.append((None, None, None, None, None, None, START))
    hot_row = ("TRIP-1", "Scooter", "007", 2.0, 90_000, "2025-12-16 23:00:00", START)
    return _add_duplicates_and_skew(rng, rows, hot_row)


def generate_edge_case_messages() -> list[tuple]:
    numeric_field_values = [None, 5, -5, 5.5, "5", 2**31, True]
    well_formed = [
        json.dumps(
            dict(zip(TRIP_MESSAGE.names, (7, "Cab", "Café", distance, fare, timestamp)))
        )
        for distance in numeric_field_values
        for fare in numeric_field_values
        for timestamp in ["2025-12-16T23:00:00Z", "soon", None, 1765926000]
    ]
    bodies = [
        *well_formed,
        "",
        "  ",
        "retry later",
        "[]",
        "null",
        "{}",
        well_formed[0][:-1],
        well_formed[0] * 2,
    ]
    return [(index, START, body) for index, body in enumerate(bodies)]


def write_edge_case_tables(data_dir: Path) -> str:
    sales = generate_edge_case_sales(1)
    tables = [
        (RAW_SALES, sales),
        (RAW_SALES_DELTA, generate_edge_case_sales(2, 200) + sales[:100]),
        (TRANSACTIONS, generate_edge_case_transactions()),
        (TRIPS, generate_edge_case_trips()),
        (TRIP_MESSAGES, generate_edge_case_messages()),
    ]
    for table, rows in tables:
        write_rows(data_dir / f"{table.name}.parquet", table.schema, rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for table in (RAW_SALES, RAW_SALES_DELTA, TRANSACTIONS, TRIPS, TRIP_MESSAGES):
        write_rows(data_dir / f"{table.name}.parquet", table.schema, [])
    return str(data_dir)
