"""Parse and clean the lines, CSV fields and free-text notes in exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    trim,
    when,
)

from airgrade.layout import NOTE_ARTIFACT

# Matches a line and its terminator. Skips a leading BOM and avoids an empty match at end of input.
_LINE_PATTERN = r"(?:\A\x{FEFF})?+(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"
# Matches a comma and the next field. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def text_lines(text: Column) -> Column:
    """Split file contents into lines, dropping LF, CRLF and CR terminators."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)


def csv_fields(line: Column) -> Column:
    """Parse an RFC 4180 line into an array of field values.

    Unlike ``from_csv``, which pads or truncates records to fit a schema, this preserves the field
    count. Lines without quotes (the common case) use a plain split. Other lines are re-delimited
    with a newline, which cannot occur within a line.
    """
    delimited = regexp_replace(concat(lit(","), line), _FIELD_PATTERN, "\n$1$2")
    unescaped = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))


def scrub_text(text: Column, characters: str = NOTE_ARTIFACT) -> Column:
    """Remove every character in ``characters``, then trim leading and trailing spaces."""
    return trim(translate(text, characters, ""))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_note(text: Column) -> Column:
    """Clean a note for storage, replacing null with an empty string."""
    return null_to_empty(scrub_text(text))


def normalize_category(text: Column, default: str = "unknown") -> Column:
    """Trim and lowercase a manually entered category, using ``default`` if it is null or blank."""
    return coalesce(nullif(lower(trim(text)), lit("")), lit(default))
