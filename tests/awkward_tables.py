"""Small edge-case tables with nulls, ties, duplicates, extreme values and hard-to-parse strings.

All data, including the deliberately corrupted lines, is synthetic test data.
"""

import csv
import io
import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tests.support import make_arrow_table

OPEN_END = date(9999, 1, 1)

ONE_LINE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "a,b",
    'say "hi"',
    "c\\o\\",
    "é",
    "é",
    "😀",
]
TEXTS = [*ONE_LINE_TEXTS, "～", "#x", "two\nlines", "dos\r\nlines"]
VALUES_BY_TYPE = {
    schemas.STRING: TEXTS,
    schemas.INT: [None, -1, 0, 1, 2, 3, 2**31 - 1, -(2**31)],
    schemas.BIGINT: [None, -1, 0, 1, 2, 3, 2**53 + 1],
    schemas.BOOLEAN: [None, True, False],
    schemas.FLOAT: [
        None,
        0.0,
        -0.0,
        0.125,
        2.5,
        2.5,
        -3.0,
        4096.0,
        float("nan"),
        float("inf"),
    ],
    schemas.DOUBLE: [None, 0.1 + 0.2, -0.0, 1e-300, 47.0],
}

TRIP_TIMES = [
    *(
        "1/1/2015 0:00",
        "01/01/2015 00:00",
        "1/1/2015 0:59",
        "1/1/2015 1:00",
        "1/2/2015 23:59",
    ),
    *(
        "3/8/2015 2:30",
        "12/31/2015 9:05",
        "2/30/2015 1:00",
        "1/1/2015 24:00",
        "1/1/2015 1:60",
    ),
    *(
        " 1/1/2015 1:00",
        "1/1/2015 1:00\n",
        "1/1/2015 1:5",
        "1/1/15 1:00",
        "pending",
        None,
    ),
]
CALL_DATES = [
    *(
        "01/01/2018",
        "01/02/2018",
        "01/07/2018",
        "01/08/2018",
        "12/31/2018",
        "06/15/2018",
    ),
    *("12/31/2017", "02/29/2016", "01/01/2019", "02/29/2018", "13/01/2018", "1/1/2018"),
    *("2018-01-01", " 01/01/2018", "01/01/2018 ", "01/1 /2018", "unknown", "", None),
]
FLIGHT_DATES = [
    *(
        "01010000",
        "02282359",
        "02291200",
        "03010000",
        "03152359",
        "03152460",
        "03160000",
    ),
    *(
        "04260230",
        "10010900",
        "12312359",
        "3051245",
        " 305",
        "305",
        "3.5",
        "TBA",
        "",
        None,
    ),
]
AIRPORTS = [
    "SFO",
    "SFO",
    "ORD",
    "ORD",
    "ord",
    "ORD ",
    "A",
    "B",
    "two\nlines",
    "😀",
    "",
    None,
]
STATIONS = [None, -5, *range(12), 2**62, 2**63 - 1]
TIMESTAMPS_MS = [
    None,
    -1,
    0,
    *(n * 900_000 for n in range(24)),
    1_800_001,
    3_599_999,
    10**13,
]
TIMESTAMPS_MS += [10**12, 10**12 + 86_400_000, 10**12 + 2 * 86_400_000 + 1]
DAYS = [
    date(year, month, day)
    for year in (2001, 2002, 2005)
    for month, day in ((1, 1), (12, 31))
]
TITLES = [
    "Senior Engineer",
    "Senior Engineer",
    "Senior Engineer ",
    "senior engineer",
    "Clerk",
    "",
]

VALUES_BY_COLUMN = {
    "candy_counts": {"state": ["CA", "CA", "ca", "CA ", "NV", "", None]},
    "bike_trips": {
        **dict.fromkeys(["starttime", "stoptime"], TRIP_TIMES),
        **dict.fromkeys(["from_station_id", "to_station_id"], STATIONS),
        "usertype": ["Member", "Day Pass", None],
        "gender": ["Female", "Female", "female", "", None],
    },
    "fire_calls": {
        "call_number": [None, *range(80)],
        "call_date": CALL_DATES,
        "city": ["San Francisco", "San Francisco", "SF", None],
        "box": [None, "", "0012", " 7", "none"],
        "row_id": [None, *(f"r{n}" for n in range(150))],
    },
    "iot_devices": {
        "battery_level": [None, -1, 0, 2, 2, 3, 9],
        "c02_level": [None, *range(800, 860), 9000],
        "cn": [None, "", "a", "A", "😀"],
        "timestamp_ms": TIMESTAMPS_MS,
    },
    "flights": {
        "flight_date": FLIGHT_DATES,
        "delay": [
            None,
            -(2**31),
            -1,
            0,
            1,
            59,
            60,
            61,
            119,
            120,
            121,
            359,
            360,
            361,
            2**31 - 1,
        ],
        "distance": [None, -1, 0, 700, 701, 1400, 1500, 2**31 - 1, -(2**31)],
        **dict.fromkeys(["origin", "destination"], AIRPORTS),
    },
}
BAD_CELLS = [
    "n/a",
    "5f",
    "1,260",
    "1984.0",
    " 5",
    "+7",
    "TRUE",
    "maybe",
    "99999999999",
    "1e2",
]


def write_awkward_tables(folder: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(rng, schemas.TABLES[name], pools)
        for name, pools in VALUES_BY_COLUMN.items()
    }
    tables |= _generate_employee_tables(rng)
    tables["trip_lines"] = _generate_csv_lines(
        rng, schemas.BIKE_TRIPS, VALUES_BY_COLUMN["bike_trips"]
    )
    call_overrides = {
        "row_id": [None, *(f"r{n}" for n in range(100, 200))],
        "delay": [None, 2.5, -1.0],
    }
    tables["fire_lines"] = _generate_csv_lines(
        rng, schemas.FIRE_CALLS, VALUES_BY_COLUMN["fire_calls"] | call_overrides
    )
    tables["device_lines"] = _generate_json_lines(rng)
    return _write(folder, tables)


def write_empty_tables(folder: Path) -> Path:
    """Write empty tables. Raw-line tables keep one line that declares their field names."""
    headers = {
        "trip_lines": ",".join(schemas.BIKE_TRIPS.names),
        "fire_lines": ",".join(schemas.FIRE_CALLS.names),
        "device_lines": json.dumps(dict.fromkeys(schemas.IOT_DEVICES.names)),
    }
    return _write(folder, {name: [("only", 1, line)] for name, line in headers.items()})


def _write(folder: Path, tables: Mapping[str, Sequence]) -> Path:
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def _generate_rows(
    rng: random.Random, schema: StructType, pools: Mapping[str, Sequence]
) -> list[dict]:
    """Generate 400 random rows, followed by 80 duplicates and one all-null row."""
    choices = {
        field.name: pools.get(field.name, VALUES_BY_TYPE[field.dataType])
        for field in schema
    }
    rows = [
        {name: rng.choice(pool) for name, pool in choices.items()} for _ in range(400)
    ]
    return [*rows, *rng.choices(rows[:30], k=80), dict.fromkeys(choices)]


def _generate_employee_tables(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate employee tables with unique primary keys, arbitrary date ranges and orphan rows."""
    employee_ids = [-4, *range(40), 2**40]
    end_dates = [*DAYS, date(2999, 1, 1), OPEN_END, OPEN_END]
    names = [text for text in TEXTS if text is not None] + ["O'Neil"]
    salaries = [0, -5, 50_000, 50_000, 2**31 - 1, -(2**31)]
    salary_keys = sorted(
        {(rng.choice(employee_ids), rng.choice(DAYS)) for _ in range(150)}
    )
    title_keys = sorted(
        {tuple(map(rng.choice, (employee_ids, TITLES, DAYS))) for _ in range(150)}
    )
    return {
        "employees": [
            (
                emp_id,
                date(1957, 4, 28),
                *rng.choices(names, k=2),
                rng.choice("MF"),
                rng.choice(DAYS),
            )
            for emp_id in employee_ids
            if emp_id not in (5, 6)
        ],
        "salaries": [
            (emp_id, rng.choice(salaries), start, rng.choice(end_dates))
            for emp_id, start in salary_keys
        ],
        "titles": [(*key, rng.choice([*end_dates, None])) for key in title_keys],
    }


def _generate_csv_lines(
    rng: random.Random, schema: StructType, pools: Mapping[str, Sequence]
) -> list:
    def serialize(row: dict) -> str:
        cells = [
            str(value).replace("\r", "").replace("\n", " ") for value in row.values()
        ]
        cells = [
            "" if value is None else cell for cell, value in zip(cells, row.values())
        ]
        if rng.random() < 0.3:
            cells[rng.randrange(len(cells))] = rng.choice(BAD_CELLS)
        cells = rng.choices(
            [cells, cells[:-3], [*cells, ""], schema.names], [30, 1, 1, 1]
        )[0]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        return buffer.getvalue().rstrip("\r\n")

    return _to_file_lines(
        rng,
        _generate_rows(rng, schema, pools),
        serialize,
        [",".join(schema.names), "\t"],
    )


def _generate_json_lines(rng: random.Random) -> list:
    def serialize(row: dict) -> str:
        fields = dict(rng.sample(sorted(row.items()), k=len(row) - rng.randrange(2)))
        if rng.random() < 0.3:
            corrupt_field = rng.choice(
                ["temp", "battery_level", "latitude", "firmware"]
            )
            fields[corrupt_field] = rng.choice(
                ["n/a", "12", "", 51.5, True, [1], {"temp": 0}]
            )
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        return rng.choices(
            [text, text[:-1], text[:40], "link down", "null"], [30, 1, 1, 1, 1]
        )[0]

    return _to_file_lines(
        rng,
        _generate_rows(rng, schemas.IOT_DEVICES, VALUES_BY_COLUMN["iot_devices"]),
        serialize,
        [],
    )


def _to_file_lines(
    rng: random.Random,
    rows: Sequence[dict],
    serialize: Callable[[dict], str],
    header_lines: list[str],
) -> list[tuple]:
    files = {name: list(header_lines) for name in ("a", "B", "b")}
    for line in [*map(serialize, rows), "", "   ", ""]:
        lines = files[rng.choice(sorted(files))]
        lines.insert(rng.randint(len(header_lines), len(lines)), line)
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
