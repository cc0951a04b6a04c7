"""Generators for small input tables with skewed keys, duplicates, gaps and boundary values.

All data is synthetic, including the deliberately malformed CSV text.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from counterflow.sources.tables import SOURCE_COLUMN_MAPPING, REGISTER_TYPES, SCHEMAS

NAN = float("nan")
HOT_STATION_ID = 10000
DAILY_STATION_IDS = (1, 2, 3, -4, 2**53 + 1)
HOURLY_STATION_IDS = tuple(range(10, 18))
STATION_IDS = (
    HOT_STATION_ID,
    HOT_STATION_ID,
    HOT_STATION_ID,
    *DAILY_STATION_IDS,
    *HOURLY_STATION_IDS,
    *range(20, 32),
)

NAMES = (
    "Alder Road",
    "Alder Road",
    " Alder Road\t",
    "ALDER ROAD",
    "Alder Rd",
    "Brücke",
    "Bru\u0308cke",
    "\u00a0Brücke\x1f",
    "Ölweg 🚲",
    "Ölweg \uff5e",
    "A",
    "",
    " ",
    None,
    "Long " * 12 + "Lane",
    'Quay, "old"',
    "100%s",
)
DIRECTIONS = ("North", "North", "North\u2003", "South", "---", "nan", "", None)
SOURCE_NAMES = (
    "y2023",
    "y2024",
    "y2025",
    "Y2025",
    "_hidden",
    ".dot",
    "../up",
    "a/b",
    "a b*[c]",
    "Zürich:1",
    "",
    "x" * 300,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: list[tuple]) -> None:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    register = _generate_register(rng)
    write_tables(
        folder,
        counter_readings=readings,
        live_readings=_generate_messages(rng, readings),
        counter_register=register,
        station_requests=_generate_requests(rng),
        source_manifest=_generate_manifest(rng),
        feed_responses=_responses(rng),
        register_exports=[
            (n, f"export_{n}.csv", _generate_register_file(rng, register, n))
            for n in range(7)
        ],
    )


def _generate_count(rng, typical_max=3):
    return (
        rng.choice((None, NAN, -1, 0, -0.0, 0.25, 400))
        if rng.random() < 0.15
        else rng.randint(0, typical_max)
    )


def _generate_readings(rng):
    readings = []
    for start in (
        datetime(2024, 3, 30, 20),
        datetime(2024, 10, 26, 23),
        datetime(2025, 12, 31, 18),
    ):
        for _ in range(900):
            ts = start + timedelta(
                seconds=rng.choice((1, 900)) * rng.randrange(50), hours=rng.randrange(9)
            )
            readings.append(
                (HOT_STATION_ID, ts, _generate_count(rng), _generate_count(rng))
            )
    for i, station_id in enumerate(DAILY_STATION_IDS):
        for day in range(i * 30, 560):
            ts = datetime(2023, 1, 1) + timedelta(days=day)
            baseline = (
                (100 + 40 * math.sin(day / 58))
                * (0.5 if ts.weekday() >= 5 else 1)
                * (1 + i * (day > 300))
            )
            if rng.random() < 0.95 and not (i == 1 and 100 < day < 190):
                readings.append(
                    (
                        station_id,
                        ts,
                        round(baseline * rng.uniform(0.9, 1.1)),
                        _generate_count(rng),
                    )
                )
    for i, station_id in enumerate(HOURLY_STATION_IDS):
        for hour in range(16 * 24):
            ts = datetime(2024, 3, 20) + timedelta(hours=hour)
            if i < 3 and 100 <= hour <= 123 + i * i * 9 - 8 * (i == 1):
                readings.append((station_id, ts, i - 1, None))
            elif rng.random() < 0.8:
                peak = 50 * (ts.hour == 4 * (i % 4))
                readings.append(
                    (station_id, ts, peak + rng.randint(0, 3), rng.choice((1, NAN)))
                )
    readings += [(20, datetime(2024, 3, day), 7, 0) for day in range(1, 30)]
    readings += [
        (21, None, 1, 1),
        (22, datetime(2024, 1, 1), None, NAN),
        (99, datetime(2026, 2, 1), -3, -1),
    ]
    readings += [
        (23, datetime(1969, 12, 31, 23, 59, 59), 1, 2),
        (23, datetime(1970, 1, 1), 1, 2),
    ]
    readings += [(23, datetime(2099, 1, 1), 0, 2)]
    for station_id, ts, bikes, _ in readings[:5000:23]:
        readings.append(
            (station_id, rng.choice((ts, ts, None)), bikes, _generate_count(rng))
        )

    rows = []
    for n, (station_id, ts, *bikes) in enumerate(readings):
        year = ts.year if ts and rng.random() < 0.97 else 2026
        coords = rng.choice(
            (
                (0, 0),
                (0, 50),
                (30, 41),
                (-1, -500),
                (499, 500),
                (None, 7),
                (2**31 - 1, -(2**31)),
            )
        )
        rows.append(
            (
                n * 3 - 50,
                f"counts_{year}",
                station_id,
                ts,
                *bikes,
                _generate_count(rng),
                None,
                *coords,
            )
        )
    rows += [(10**12 + n, *rows[0][1:]) for n in range(300)]
    rng.shuffle(rows)
    return rows


def _generate_messages(rng, readings):
    rows = []
    for n in range(600):
        _, _, station_id, ts, *counts, _, _ = rng.choice(readings[:400])
        received_at = datetime(2026, 3, 26) + timedelta(minutes=15 * n)
        if rng.random() < 0.4:
            ts = rng.choice(
                (
                    None,
                    *(
                        received_at - timedelta(hours=delay)
                        for delay in (-1, 0, 1, 24, 48)
                    ),
                )
            )
        if rng.random() < 0.6:
            counts = [_generate_count(rng, 30) for _ in counts]
        rows.append((2**60 + n * 7, received_at, station_id, ts, *counts))
    rows.append((5, datetime(2026, 3, 1), 77, None, 1, 1, None, None))
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_register(rng):
    timestamps = (
        20230101000000,
        20230601120000,
        20230601120001,
        20240330220015,
        20240331023000,
        20240331000000,
        20241027020000,
        20260101000000,
        19691231235959,
        99991231235959,
        20230231000000,
        20230101235960,
        20230101240000,
        20230415,
        0,
        None,
    )
    points = [
        f"POINT ({x} {y})"
        for x in (-150, 0, 0.5, 90, 1200, 2000.0)
        for y in (-120, 0, 1600, 1750.1)
    ]
    points += ["POINT (0 0)"] * 8 + [
        "POINT EMPTY",
        "POINT (1e3 5)",
        "POINT (1 2)\n",
        "point (1 2)",
        None,
    ]
    rows = []
    for objectid in rng.sample(range(-5, 400), 90):
        is_isolated = rng.random() < 0.15
        rows.append(
            (
                objectid,
                (
                    rng.choice((None, 500 + objectid))
                    if is_isolated
                    else rng.choice(STATION_IDS)
                ),
                rng.choice(("D1", "D1", "D2", "d2", "", None)),
                rng.choice(
                    (None, "", f"L{objectid % 5}")
                    if is_isolated
                    else ("C1", "C1", " C1", "C2", "A", None)
                ),
                (
                    rng.choice((None, f"Lone {objectid % 7}"))
                    if is_isolated
                    else rng.choice(NAMES)
                ),
                rng.choice(timestamps),
                rng.choice(timestamps),
                rng.choice(DIRECTIONS),
                rng.choice(DIRECTIONS),
                rng.choice((1.25, 0.5, 1.1, 2.0, 0.0, -1.0, NAN, math.inf, None)),
                rng.choice(("aktuell", "aktuell", "Aktuell", "früher", None)),
                0,
                1,
                None,
                rng.choice(points),
            )
        )
    return rows


def _generate_requests(rng):
    site_names = [name for name in NAMES if name is not None]
    site_names += ["alder road", "Adler Road", "Ölweg", "Lone 3", "Nowhere", "B"]
    prefixes = ("plots", "plots", "plots", "", "../x", "_p", "ü=1/2")
    rows = [
        (
            n * 2,
            rng.choice(prefixes),
            rng.choice(site_names),
            rng.choice(DIRECTIONS[:-1]),
        )
        for n in range(70)
    ]
    return [*rows, (999, "unserved", "Nowhere", "North")]


def _make_url(file_no):
    return f"https://counts.invalid/{file_no}.csv?part=a b"


def _generate_manifest(rng):
    entries = [
        (tier, name)
        for tier in ("static", "dynamic", "Static")
        for name in rng.sample(SOURCE_NAMES, 9)
    ]
    rng.shuffle(entries)
    return [
        (n * 5, tier, name, _make_url(rng.randrange(14)))
        for n, (tier, name) in enumerate(entries)
    ]


def _responses(rng):
    statuses = (200, 200, 200, 200, 200, 304, 399, 400, 503)
    ids_and_timestamps = [
        (2**55 + n, datetime(2026, 4, 1) + timedelta(hours=n)) for n in range(100)
    ]
    return [
        (
            response_id,
            served_at,
            _make_url(max(0, rng.randrange(-6, 12))),
            rng.choice(statuses),
            _generate_count_file(rng),
        )
        for response_id, served_at in rng.sample(ids_and_timestamps, 60)
    ]


def _generate_count_file(rng):
    if rng.random() < 0.12:
        return rng.choice(("", "\ufeff", "\n\r\n", "<html>down</html>\n<p>a, b</p>"))
    valid_values = {
        "FK_STANDORT": ("10000", "10000", "1", "-4", "010", "9007199254740993"),
        "DATUM": (
            "2024-03-31T02:30",
            "2024-03-31 02:30:00",
            "2024-02-29T23:59:59",
            "",
            "NULL",
        ),
    }
    invalid_values = {
        "FK_STANDORT": ("", "NA", "7.0", "+7", " 7", "1" * 19, "٣"),
        "DATUM": (
            "2023-02-29T00:00",
            "2024-01-01T24:00",
            "2024-01-01",
            "2024-1-1T0:00",
            "2024-01-01T00:00:60",
            "now",
        ),
    }
    columns = [*SOURCE_COLUMN_MAPPING, "OST", 'NOTE, "free"']
    rng.shuffle(columns)
    if rng.random() < 0.1:
        columns[columns.index(rng.choice(list(SOURCE_COLUMN_MAPPING)))] = rng.choice(
            ("datum", " VELO_IN")
        )
    error_rate = rng.choice((0, 0, 0, 0.08))

    def generate_value(column):
        if column not in SOURCE_COLUMN_MAPPING:
            return rng.choice(("", 'a, "b"', "\\", "#x"))
        if rng.random() < error_rate:
            return rng.choice(
                invalid_values.get(
                    column, ("1e3", "7d", ".5", "5.", " 1", "inf", "NAN", "1,5")
                )
            )
        return rng.choice(
            valid_values.get(
                column, ("3", "3", "3.0", "0", "-0", "-1.25", "", "#N/A N/A", "nan")
            )
        )

    records = [
        [*map(generate_value, columns), "second of its name"]
        for _ in range(rng.choice((0, 3, 12, 12)))
    ]
    if error_rate and records:
        records += [records[0][: rng.randrange(1, 8)], [" "]]
    return _render_csv(rng, [[*columns, "VELO_IN"], *records])


def _generate_register_file(rng, register, export_no):
    if export_no == 0:
        return ""
    missing_column = {1: "richtung_out", 2: "objectid", 3: "von"}.get(export_no)
    columns = [
        column
        for column in rng.sample(list(REGISTER_TYPES), len(REGISTER_TYPES))
        if column != missing_column
    ]
    numeric_edge_cases = (
        "1.0",
        " +2 ",
        "1e1",
        "110e-1",
        "1.2E1",
        "3.",
        ".5",
        "7d",
        "0x10",
        "1 0",
    )
    numeric_edge_cases += ("3000000000", "1e19", "1e999", "N/A")
    records = []
    for entry in rng.choices(register, k=25):
        fields = dict(
            zip(
                REGISTER_TYPES,
                ("" if value is None else str(value).strip("\n") for value in entry),
            )
        )
        if rng.random() < 0.5:
            fields[
                rng.choice(("objectid", "id1", "id1", "velo", "korrekturfaktor"))
            ] = rng.choice(numeric_edge_cases)
        records.append([fields[column] for column in columns])
    return _render_csv(rng, [columns, *records, records[0][:4]])


def _render_csv(rng, rows):
    quote_all = rng.random() < 0.3
    line_sep = rng.choice(("\n", "\r\n"))

    def format_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or "," in text or '"' in text
            else text
        )

    lines = (
        line_sep * (rng.random() < 0.1) + ",".join(map(format_field, row))
        for row in rows
    )
    return (
        rng.choice(("", "\ufeff")) + line_sep.join(lines) + rng.choice(("", line_sep))
    )
