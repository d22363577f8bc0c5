"""Tests for column functions against hand-computed results. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_seconds

from airgrade.functions import bands, clock, numbers, text

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def to_date(column):
    return clock.parse_date(clock.extract_date_token(column))


CONVERSIONS = {
    numbers.to_measure: {
        **{"0.4": 0.4, " .4 ": 0.4, "+4.00E-01": 0.4, "-0.1": -0.1, "5.": 5.0},
        **dict.fromkeys(
            ["#DIV/0!", "cal", "NaN", "Infinity", "0,4", "0.4d", "1e999", "-1e999"]
        ),
        **dict.fromkeys(["0.4\n", "\t0.4", "０.４", ".", "", None]),
    },
    numbers.to_code: {
        **{"1": 1, "1.0": 1, "1.7": 1, "-1.7": -1, "2147483647.9": 2**31 - 1},
        **dict.fromkeys(["2147483648", "Y", None]),
    },
    numbers.sentinel_to_null: {
        "#DIV/0!": None,
        "#div/0!": "#div/0!",
        "0.4": "0.4",
        None: None,
    },
    clock.parse_hour: {
        "07": 7,
        "7.0": 7,
        "0": 0,
        "23": 23,
        "7.5": None,
        "07:00": None,
        "24": None,
    },
    clock.extract_date_token: {
        "on 13/02/2011 or 14/02/2011": "13/02/2011",
        "1/2/2011": "",
    },
    to_date: {
        "03/02/2011": date(2011, 2, 3),
        "'29/02/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["29/02/2023", "31/02/2011 01/03/2011", "00/00/0000", "2011-02-03", ""]
        ),
    },
    text.scrub_text: {
        " 'cal') ": "cal",
        "(inlet)": "(inlet",
        "\tOK\xa0": "\tOK\xa0",
        None: None,
    },
    text.to_note: {None: "", "')": "", "Zero Air": "Zero Air"},
}


@pytest.mark.parametrize(
    "function", CONVERSIONS, ids=lambda function: function.__name__
)
def test_conversion(spark, function):
    cases = CONVERSIONS[function]
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_risk_band_is_upper_inclusive_and_null_for_missing_values(spark):
    values = [
        -0.1,
        0.2,
        0.200001,
        0.4,
        0.6,
        0.600001,
        None,
        math.nan,
        math.inf,
        -math.inf,
    ]
    assert apply(spark, bands.risk_band, values, "double") == [
        0,
        0,
        1,
        1,
        2,
        3,
        *[None] * 4,
    ]


def test_band_names(spark):
    names = apply(spark, bands.band_name, [0, 1, 2, 3, 4, -1, None], "int")
    assert names == ["Low", "Moderate", "High", "Very High", None, None, None]


def test_stratum_key_requires_both_bands(spark):
    strata = apply(
        spark, lambda band: bands.stratum_key([lit(1), band]), [3, None], "int"
    )
    assert strata == ["1_3", None]


def test_hour_conversions_ignore_session_time_zone(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    dst_overlap = datetime(2024, 11, 3, 1, 59)
    timestamps = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23)]
    data_type = "timestamp_ntz"
    hours = apply(
        spark,
        lambda ts: clock.hour_start(clock.hour_index_of(ts)),
        timestamps,
        data_type,
    )
    assert hours == [ts.replace(minute=0) for ts in timestamps]
    seconds = apply(
        spark,
        lambda ts: unix_seconds(clock.to_utc_timestamp(ts)),
        timestamps,
        data_type,
    )
    assert seconds == [(ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\$é', max_size=5), min_size=1, max_size=12), min_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trips_with_csv_writer(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(spark, text.csv_fields, buffer.getvalue().splitlines()) == records


def test_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'a,""' * 100_000 + '",2'
    assert apply(spark, text.csv_fields, [line]) == [["1", 'a,"' * 100_000, "2"]]


@few_examples
@given(st.lists(st.text("a\r\n\x0b\x85", max_size=8), min_size=30))
def test_text_lines_matches_universal_newlines(spark, texts):
    expected = [
        [line.rstrip("\n") for line in io.StringIO(value, newline=None)]
        for value in texts
    ]
    assert apply(spark, text.text_lines, texts) == expected
