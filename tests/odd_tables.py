"""Small input tables covering edge cases. All data is synthetic.

The time series cross processing block boundaries, the Unix epoch and a daylight saving transition.
One hour of one pair is heavily duplicated, so the archive is skewed towards that key.
"""

from __future__ import annotations

import itertools
import math
import random
from datetime import date, datetime, timedelta

from airgrade.operators.series import BLOCK_HOURS

HOUR = timedelta(hours=1)
BLOCK = BLOCK_HOURS * HOUR
EPOCH = datetime(1970, 1, 1)
BLOCK_EDGE = EPOCH + 230 * BLOCK
SUMMER_TIME = datetime(2024, 3, 10, 2)
LOADED = datetime(2024, 3, 9, 23)

GAPS = (None, None, math.nan, math.inf, -math.inf)
NOTES = (
    None,
    None,
    None,
    "",
    " ",
    "')",
    " 'cal') ",
    "No data",
    "\tspan ok",
    "vérifié\u00a0",
)
NUMBER_TEXTS = (
    *(
        "0.1",
        "0.2",
        "0.35",
        "0.4",
        "0.6",
        "0.61",
        "-0.1",
        "+.4",
        "5.",
        " 0.7 ",
        "4.00E-01",
        "1",
    ),
    *(
        None,
        "",
        " ",
        "#DIV/0!",
        "cal",
        "CAL",
        " cal ",
        "NaN",
        "Infinity",
        "0,4",
        "0.4d",
        "1e999",
    ),
    *("０.４", "\t0.4", "1e", ".", "-", "0x10", "1_0"),
)
FLAG_TEXTS = (
    "0",
    "1.0",
    "1.7",
    "-1.7",
    "2147483647.9",
    "2147483648",
    "-2147483649",
    "Y",
    None,
)
DATE_TEXTS = (
    *(
        "10/03/2024",
        "10/03/2024",
        "10/03/2024",
        "09/03/2024",
        "on 11/03/2024",
        "29/02/2024 00:00",
    ),
    *("31/02/2024 (was 01/03/2024)", "1/3/2024", "2024-03-10", "", None),
)
HOUR_TEXTS = (
    *map(str, range(24)),
    *("07", "7.0", " 7", "1e1", "-0", "7.5", "07:00", "24", "-1", None),
)


def _random_measurement(rng: random.Random, level: float) -> float | None:
    if rng.random() < 0.12:
        return rng.choice(GAPS)
    return rng.choice([0.2, 0.4, 0.6, *[round(rng.gauss(level, 0.15), 3)] * 12])


def _hourly_range(start: datetime, hours: int) -> list[datetime]:
    return [start + offset * HOUR for offset in range(hours)]


def hourly_readings() -> list[tuple]:
    """Return rows for the archive of hourly readings."""
    rng, ids = random.Random(1), itertools.count(-20)
    boundary_hours = _hourly_range(BLOCK_EDGE - 30 * HOUR, 60)
    multi_block_hours = [
        hour + n * BLOCK for n in (0, 1, 3) for hour in boundary_hours[25:35]
    ]
    hours_by_pair = {
        1: boundary_hours,
        2: multi_block_hours,
        3: _hourly_range(EPOCH - 30 * HOUR, 60),
        4: _hourly_range(SUMMER_TIME - 20 * HOUR, 50) + [SUMMER_TIME] * 200,
        5: multi_block_hours,
        6: boundary_hours,
        7: [SUMMER_TIME],
        8: boundary_hours,
        -9: rng.sample(boundary_hours, 25),
    }
    rows = []
    for pair_id, hours in hours_by_pair.items():
        for hour in hours + rng.sample(hours, len(hours) // 5):
            co_a, co_8h_a, co_b, co_8h_b = (
                _random_measurement(rng, mean) for mean in (0.3, 0.3, 0.7, 0.8)
            )
            if pair_id == 5:
                co_b = co_8h_b = None
            if pair_id == 6:
                co_a, co_8h_a, co_8h_b = 0.2, 0.2, 0.9
            if pair_id == 8 and abs(hour - BLOCK_EDGE) < 12 * HOUR:
                co_a = math.nan
            site_a = co_a, co_8h_a, rng.choice([1, 1, 0, 2, None]), rng.choice(NOTES)
            site_b = co_b, co_8h_b, rng.choice([1, 1, 0, 2, None]), rng.choice(NOTES)
            loaded_at = LOADED + rng.randrange(6) * HOUR
            fields = hour.date(), hour.hour, *site_a, *site_b
            for _ in range(rng.choice([1, 1, 1, 1, 2])):
                rows.append((next(ids), pair_id % 5, pair_id, *fields, loaded_at))
    for day, hour in [
        (None, 3),
        (date(2024, 3, 10), 24),
        (date(2024, 3, 10), None),
    ] * 3:
        rows.append(
            (next(ids), 1, 1, day, hour, 9.5, 3.0, 1, "", -0.2, -0.1, 0, "", LOADED)
        )
        rows.append((next(ids), 99, 10, *[None] * 10, LOADED))
    rng.shuffle(rows)
    return rows


def _random_text_fields(rng: random.Random) -> list[str | None]:
    site_choices = [
        NUMBER_TEXTS,
        NUMBER_TEXTS,
        FLAG_TEXTS,
        (*NOTES, 'shows "E4", twice', "bay 2\\"),
    ]
    return [
        rng.choice(choices)
        for choices in (DATE_TEXTS, HOUR_TEXTS, *site_choices, *site_choices)
    ]


def staged_rows() -> list[tuple]:
    """Return raw rows with load times before, equal to and after those in the archive."""
    rng = random.Random(2)
    return [
        (
            n,
            4,
            rng.choice([4, 4, 7, 11]),
            *_random_text_fields(rng),
            LOADED + n % 7 * HOUR,
        )
        for n in range(-100, 200)
    ]


def _format_csv_line(fields: list[str | None], rng: random.Random) -> str:
    def format_field(field: str) -> str:
        needs_quotes = "," in field or '"' in field or rng.random() < 0.05
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(format_field(field or "") for field in fields)


def export_files() -> list[tuple]:
    """Return exports with all line endings, malformed lines, duplicates and a full-length file."""
    rng = random.Random(3)
    header = ["comment,,,,,,,,,"] * 14 + [""]
    base_line = "10/03/2024,5,0.1,2147483648,1,,99999999999999999999,NaN,+1,"
    malformed = [
        "",
        " , ,",
        ",,,,,,,,,",
        "10/03/2024,5",
        f"{base_line},",
        base_line.replace(",", ";"),
        '""',
    ]
    control_char_line = f"{base_line}a\x0bb\x0cc\x85d\u2028e\ufeff"

    def build_csv(line_ending: str) -> str:
        lines = [_format_csv_line(_random_text_fields(rng), rng) for _ in range(60)]
        return line_ending.join([*header, *lines, *malformed, control_char_line])

    full_csv = "\n".join(
        [*header, *[base_line] * 3632, "11/03/2024,6,9,9,9,,9,9,9,footer"]
    )
    duplicate_csv = build_csv("\r\n") + "\r\n"
    contents = [
        build_csv("\n"),
        duplicate_csv,
        "\ufeff" + build_csv("\r") + "\r\r",
        full_csv,
        None,
        None,
        "",
        "",
        "\n",
    ]
    contents += [
        "\ufeff",
        "\n".join(header),
        duplicate_csv,
        duplicate_csv.removesuffix("\r\n"),
        duplicate_csv,
    ]
    files = [
        (n - 2, 1, 1, "same name.csv", LOADED - n // 2 * 300 * HOUR, content)
        for n, content in enumerate(contents)
    ]
    return [*files, (50, 2, -9, "other [pair].csv", LOADED, duplicate_csv)]


def live_readings() -> list[tuple]:
    """Return borderline-late, corrected, duplicate, undated and future-dated messages."""
    rng, ids = random.Random(4), itertools.count()
    delays = [HOUR / 12] * 6 + [
        6 * HOUR,
        6 * HOUR + timedelta(microseconds=1),
        40 * HOUR,
    ]
    rows = []
    for pair_id, site in [(1, "a"), (1, "b"), (2, "a"), (2, "A"), (3, "b")]:
        for hour in _hourly_range(SUMMER_TIME - 24 * HOUR, 60):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                observed_at = hour + timedelta(minutes=rng.choice([0, 0, 7, 59]))
                co = _random_measurement(rng, 0.62 + 0.3 * math.sin(hour.hour / 3))
                values = co, rng.choice([1, 0, None]), rng.choice(NOTES)
                arrived_at = observed_at + rng.choice(delays)
                message = next(ids), 1, pair_id, site, observed_at, *values, arrived_at
                rows += [message] * rng.choice([1, 1, 2])
    early_time = SUMMER_TIME - 20 * HOUR
    rows.append((next(ids), 1, 1, "a", None, 5.0, 1, None, early_time))
    rows.append((next(ids), 1, 4, "a", datetime(2031, 1, 1), 0.9, 1, None, early_time))
    rows += [
        (next(ids), 1, 5, "a", hour, 0.2, 1, None, hour)
        for hour in _hourly_range(early_time, 3)
    ]
    rows += [
        (next(ids), 1, 6, "a", early_time, 0.1 * (n % 9), 1, None, early_time)
        for n in range(200)
    ]
    rng.shuffle(rows)
    return rows


def prediction_log() -> list[tuple]:
    """Return four overlapping runs with invalid bands, malformed probabilities and duplicates."""
    rng = random.Random(5)
    rows = []
    for log_id in range(900):
        run_id = rng.choice([1, 1, 2, 3, 77])
        top_band_prob = rng.randrange(21) / 20
        malformed = [
            None,
            [],
            [0.5] * 5,
            [0.0, 0.0, 0.0, math.nan],
            [0.0, 0.0, 0.0, None],
        ]
        row = (
            log_id,
            run_id,
            rng.choice([1, 1, 2, 404]),
            "a" if run_id == 3 else rng.choice("aaabbbA"),
            date(2022, rng.choice([4, 5]), 30),
            rng.randrange(4),
            (
                "holdout"
                if run_id == 2
                else rng.choice(["holdout", "holdout", "train", "Train"])
            ),
            rng.choice([0, 1, 1, 2, 3, 3, None, 4]),
            rng.choice([0, 1, 2] if run_id == 2 else [0, 1, 1, 2, 3, -1]),
            rng.choice(
                [*[[1 - top_band_prob, 0.0, 0.0, top_band_prob]] * 12, *malformed]
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def site_pairs() -> list[tuple]:
    """Return pairs with unnormalized names and settings, omitting some that other tables use."""
    return [
        (1, 1, "Mill Lane", " Roadside ", "Mill Lane", "roadside"),
        (2, 1, None, "", " Quay ", None),
        (3, 1, "North", "RURAL", "South", "  "),
        (4, 404, "East", "rooftop", "West", "centre"),
        (6, 2, "Park", "suburb", "Bridge", "Centre"),
        (12, 3, "Unused", "rural", "Unused", "rural"),
    ]


def networks() -> list[tuple]:
    """Return networks with unsorted, duplicate, partly invalid, empty or null band edges."""
    return [
        (0, "Unusable edges", [math.nan, None, math.inf]),
        (1, "Untidy edges", [0.6, 0.2, None, 0.2, math.nan, 0.35, -0.5, 1.0]),
        (2, "One edge", [0.4]),
        (3, "No edges", []),
        (99, "Null edges", None),
    ]


def model_runs() -> list[tuple]:
    """Return model runs, including one with no log rows and omitting one that the log uses."""
    return [
        (1, 50, 5, LOADED),
        (2, 100, 10, LOADED),
        (3, 50, 5, LOADED),
        (4, 50, 10, LOADED),
    ]
