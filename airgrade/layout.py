"""Definitions shared by all jobs: export layout, risk bands and model features.

A network consists of pairs of monitoring sites. Both sites in a pair, ``a`` and ``b``, are reported
in the same row, so most columns appear twice, suffixed with the site letter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

SITES = ("a", "b")

# The fields of a data line, in file order.
FIELDS = (
    "obs_date",
    "obs_time",
    "co_a",
    "co_8h_a",
    "flag_a",
    "note_a",
    "co_b",
    "co_8h_b",
    "flag_b",
    "note_b",
)
MEASURES = ("co_a", "co_8h_a", "co_b", "co_8h_b")
READINGS = ("co_a", "co_b")
AVERAGES = ("co_8h_a", "co_8h_b")
FLAGS = ("flag_a", "flag_b")
NOTES = ("note_a", "note_b")

# Zero-based, inclusive range of data lines, between the header comments and an optional footer.
FIRST_DATA_LINE = 15
LAST_DATA_LINE = 3646

# Date format, spreadsheet error values and stray note characters found in exports.
DATE_PATTERN = r"\d{2}/\d{2}/\d{4}"
DATE_FORMAT = "dd/MM/yyyy"
SPREADSHEET_ERRORS = ("#DIV/0!",)
NOTE_ARTIFACT = "')"

# Flag value for an approved hourly reading, and the default when the flag is missing.
APPROVED_FLAG = 1
DEFAULT_FLAG = 0

# Risk bands of the 8-hour average. Each edge is the inclusive upper bound of its band.
AVERAGE_HOURS = 8
BAND_EDGES = (0.2, 0.4, 0.6)
BAND_NAMES = ("Low", "Moderate", "High", "Very High")
BANDS = tuple(range(len(BAND_NAMES)))
VERY_HIGH = BANDS[-1]
VERY_HIGH_THRESHOLD = BAND_EDGES[-1]

# A sensor that repeats the same reading for this many hours is considered stuck.
STUCK_HOURS = 12

# Features in vector order. The 8-hour averages define the label, so they would cause leakage.
FEATURES = ("obs_time", "co_a", "flag_a", "co_b", "flag_b", "day", "month", "year")

# Training set fraction, number of cross-validation folds and global random seed.
TRAIN_RATE = 0.8
FOLDS = 2
SEED = 42


@dataclass(frozen=True)
class ExportLayout:
    """An export's data line range and the sentinels that mark missing measurements.

    If ``last_line`` is ``None``, data is read to the end of each file.
    """

    first_line: int = FIRST_DATA_LINE
    last_line: int | None = LAST_DATA_LINE
    markers: Sequence[str] = SPREADSHEET_ERRORS
