"""Small synthetic input tables covering dirty data and edge cases."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.builders import QUARTER, lines, utc, write_table

HOUR = timedelta(hours=1)

# Deliberately corrupted cells.
INVALID_TIMESTAMPS = [
    None,
    "",
    " NA ",
    "null",
    "NULL",
    "12:30:00",
    "2025-02-29T00:00:00Z",
    "2025-01-01T24:00:00Z",
    "2025-1-1",
    "2025-01-01t00:00z",
    "2025-01-01T00:00:00.1234567Z",
    "\t2025-01-01",
    "0000-01-01",
]
INVALID_VALUES = [
    None,
    "",
    "NaN",
    "nan",
    "N/A",
    "1,5",
    "12 MW",
    "Infinity",
    "1e999",
    "0x10",
    "1d",
    "−3",
    ".",
    "1_0",
]
EDGE_CASE_NUMBERS = ["0", "0", "-0.0", "-9999", "+12.", ".5e3", " 1E2 ", "99999"]

SPECS = [
    (
        "consumption",
        "consumption_*.csv",
        ";",
        "startTime",
        'Use; "net"',
        "consumption_mwh_h",
    ),
    ("production", "production_*.csv", ";", "startTime", "Output", "production.mwh/h"),
    ("wind", "*_wind*.csv", "|", "startTime", "Output", "wind_mwh_h"),
    ("price", "prices+*.csv", ",", "hour", "price", "avg_price_eur_mwh"),
]

# (area, start time, reading count, interval). Covers both DST transitions, a year end, a month
# rollover, the Unix epoch, an unaligned grid with fractional seconds, and years of sparse history.
PERIODS = [
    (1, utc("2025-10-25T18:00"), 150, QUARTER),
    (2, utc("2025-03-29T20:00"), 110, QUARTER),
    (3, utc("2024-12-31T19:00"), 40, QUARTER),
    (4, utc("2026-07-31T17:00"), 30, QUARTER),
    (5, utc("1969-12-31T20:00"), 30, QUARTER),
    (6, utc("2025-01-31T20:07:01.25"), 30, QUARTER),
    (7, utc("2023-12-20T00:00"), 130, timedelta(days=6, minutes=45)),
    (-8, utc("2025-10-20T00:00"), 120, 3 * HOUR),
]


def _format_random_timestamp(rng: random.Random, timestamp: datetime) -> str:
    offset = timezone(timedelta(minutes=rng.choice([0, 120, 345, -210])))
    timespec = "minutes" if timestamp.second == timestamp.microsecond == 0 else "auto"
    return rng.choice(
        [
            timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
            timestamp.astimezone(offset).isoformat(timespec=timespec),
            f" {timestamp.replace(tzinfo=None).isoformat(' ', timespec)}  ",
        ]
    )


def _cells(
    rng: random.Random, start: datetime, count: int, step: timedelta, mean: float
) -> list:
    """Generate (time, value) cells with gaps, duplicates, off-grid times and invalid values.

    The cell at ``start`` is always valid.
    """
    cells = [(_format_random_timestamp(rng, start), str(mean))]
    for i in range(1, count):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            timestamp = start + i * step + timedelta(minutes=7 * (rng.random() < 0.06))
            time = (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.03
                else _format_random_timestamp(rng, timestamp)
            )
            valid_values = [f"{rng.gauss(mean, 10):.2f}"]
            [values] = rng.choices(
                [valid_values, EDGE_CASE_NUMBERS, INVALID_VALUES], [8, 2, 1]
            )
            cells.append((time, rng.choice(values)))
    rng.shuffle(cells)
    return cells


def _meter_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for area, start, count, step in PERIODS:
        for series in ("consumption", "production", "wind"):
            for file, divisor in ((f"{series}_r10.csv", 1), (f"{series}_r2.csv", 4)):
                rows += lines(
                    _cells(rng, start, count // divisor, step, 100), area, series, file
                )
    slots = [utc("2025-06-01T00:00") + i * QUARTER for i in range(90)]
    for area, consumption, production in [
        (10, ["5"], ["7"]),
        (11, ["0", "-1", None, "0"], ["3", "4", "5", "6"]),
        (12, ["error", ""], ["1", "2"]),
        (13, ["5"] * 90, ["5"] * 90),
        (14, ["0"] * 30 + ["10"] + ["0"] * 45 + ["56"] + ["-1"] * 13, ["20"] * 90),
    ]:
        rows += lines(zip(slots, consumption), area, "consumption", "c.csv")
        rows += lines(zip(slots, production), area, "production", "p.csv")
    rows += lines(
        [(slots[0], n % 3) for n in range(100)] + [("never", 1)] * 100,
        15,
        "Consumption",
    )
    # Invalid timestamps between valid ones, in both sort orders, with some rows sharing a slot.
    cells = [
        (slots[0], 10),
        ("?", 11),
        (None, 12),
        (slots[3], 16),
        ("?", 17),
        (slots[5], 18),
        ("?", 1),
    ]
    rows += lines(cells, 16) + lines(cells[::-1] + [(slots[4], 20)], 16, file="b.csv")
    return rows


def _update_rows(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        -5.0,
        100.0,
        1e4,
    ]
    messages = []
    for area, start, count, step in [
        *PERIODS,
        (99, utc("2025-05-30T00:00"), 30, 5 * HOUR),
    ]:
        for series in ("consumption", "production") * count:
            timestamp = start + rng.randrange(1, count + 9) * step
            timestamp += timedelta(minutes=4 * (rng.random() < 0.05))
            is_edge_case = rng.random() < 0.3
            reading = (
                rng.choice(edge_cases) if is_edge_case else round(rng.gauss(100, 9), 1)
            )
            messages.append(
                (area, series, None if rng.random() < 0.02 else timestamp, reading)
            )
    # One message misaligns a series' entire time grid, and one interval is updated many times.
    messages.append((3, "production", utc("2024-12-31T18:55"), 80.0))
    revised_slot = utc("2025-06-01T00:00")
    messages += [
        (13, "wind", revised_slot, rng.choice([1.0, 2.0, None])) for _ in range(150)
    ]
    rng.shuffle(messages)
    rows = [
        (update_id, *message, utc("2026-08-01T00:00") + rng.randrange(40) * HOUR)
        for update_id, message in enumerate(messages)
    ]
    return rows + rng.sample(rows, 80)


def _review_rows(rng: random.Random) -> list[tuple]:
    """Generate conflicting reviews with tied timestamps for most readings, flagged or not."""
    verdicts = [
        "sensor_error",
        "sensor_error",
        "real_event",
        "unclear",
        "Sensor_Error",
        "",
        None,
    ]
    readings = [
        (area, series, start + i * step + timedelta(minutes=minutes))
        for area, start, count, step in PERIODS
        for series in ("consumption", "wind")
        for i in range(count)
        for minutes in (0, 0, 0, 7)
    ]
    return [
        (
            review_id,
            *reading,
            rng.choice(verdicts),
            utc("2026-08-01T00:00") + rng.randrange(3) * HOUR,
        )
        for review_id, reading in enumerate([*readings, (1, "consumption", None)])
    ]


def _price_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for area, start, count, step in PERIODS:
        first_hour = start.replace(minute=0, second=0, microsecond=0)
        cells = _cells(rng, first_hour, count, max(step // HOUR, 1) * HOUR, 4)
        rows += [
            (area % 2, f"prices{area}.csv", n, *cell) for n, cell in enumerate(cells)
        ]
    for n, (month, price) in enumerate(
        [(1, "0"), (2, "-3"), (3, "2"), (4, None), (6, "1")]
    ):
        rows.append((2, "prices.csv", n, f"2025-0{month}-01", price))
    return rows


def _generate_file_lines(
    rng: random.Random, spec: tuple, cells: list
) -> list[str | None]:
    """Generate CSV lines with shuffled and extra columns, quoting, blank lines and ragged rows."""
    _, _, separator, time_column, value_column, _ = spec
    column_order = rng.sample(range(3), 3)

    def format_line(*fields: str | None) -> str:
        def maybe_quote(text: str) -> str:
            must_quote = separator in text or '"' in text
            return (
                '"' + text.replace('"', '""') + '"'
                if must_quote or rng.random() < 0.2
                else text
            )

        return separator.join(
            maybe_quote(fields[index] or "") for index in column_order
        )

    header = format_line(time_column, value_column, "note")
    body = [
        format_line(time, value, rng.choice(["", f'a{separator} "b"', "é"]))
        for time, value in cells
    ]
    for bad_line in (None, "", header, "lonely", " ", body[0] + separator):
        body.insert(rng.randrange(len(body)), bad_line)
    return [
        *rng.choice([[], [""]]),
        rng.choice(["", "\N{BYTE ORDER MARK}"]) + header,
        *body,
    ]


def _extract_rows(rng: random.Random) -> list[tuple]:
    name_templates = [
        "consumption_{}.csv",
        "production_{}.csv",
        "all_wind{}.csv",
        "prices+{}.csv",
    ]
    files = {}
    for folder, start, count, _ in PERIODS[:1] + PERIODS[3:6]:
        for spec, template in zip(SPECS, name_templates):
            for suffix, divisor in (("2025", 1), ("2025 (1)=%41ä", 4)):
                step = HOUR if spec[0] == "price" else QUARTER
                cells = _cells(rng, start, count // divisor, step, 90)
                files[folder, template.format(suffix)] = _generate_file_lines(
                    rng, spec, cells
                )
    files[1, "production_wind.csv"] = ["startTime;Output;Output", "2025-10-26;1;2"]
    files[2, "production_error.csv"] = ["<html>", "x" * 20_000, '"y";' * 5_000]
    files[2, "production_header.csv"] = ["startTime;Output"]
    files[2, "production_blank.csv"] = [None, ""]
    files[2, "production_long.csv"] = ["startTime;Output", '"z";' * 5_000]
    files[2, "production_1.csv._COPYING_"] = files[2, ""] = [
        "startTime;Output",
        "2025-01-01;1",
    ]
    files[2, "PRODUCTION_1.CSV"] = files[2, "_notes"] = [
        "startTime;Output",
        "2025-01-01;1",
    ]
    return [
        (*file, n, text)
        for file, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    meter_rows = _meter_rows(rng)
    files = [*sorted({row[:3] for row in meter_rows})[2:], (77, "wind", "empty.csv")]
    pull_times = [
        None,
        utc("2025-01-01T00:00"),
        utc("2025-07-01T00:00"),
        utc("2026-01-01T00:00"),
    ]
    areas = [
        (1, 1, "America/St_Johns"),
        (2, 0, "europe/stockholm"),
        (3, None, "Asia/Kathmandu"),
        (4, 0, "UTC"),
        (5, 1, "Europe/Lisbon "),
        (7, 1, None),
        (-8, 0, "America/Argentina/Salta"),
        (13, 2, "Mars/Olympus"),
        (14, 404, "+02:00"),
    ]
    tables = {
        "meter_readings": meter_rows,
        "meter_files": [(*file, rng.choice(pull_times)) for file in files],
        "meter_updates": _update_rows(rng),
        "price_readings": _price_rows(rng),
        "grid_areas": areas,
        "extract_lines": _extract_rows(rng),
        "dataset_specs": SPECS,
        "outlier_reviews": _review_rows(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))
