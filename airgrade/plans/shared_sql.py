"""SQL fragments shared by the DuckDB reference queries.

The queries favour readability over performance and share no logic with the Spark jobs.
"""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
READING_FIELDS = (
    "obs_date, obs_time, co_a, co_8h_a, flag_a, note_a, co_b, co_8h_b, flag_b, note_b"
)
IS_TRAINING_ROW = "('0x' || md5('42:' || row_id)[:8])::BIGINT / 4294967296 < 0.8"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def fill_with_mean(value: str, over_clause: str = "OVER ()") -> str:
    """Build an expression that imputes missing values with a window mean, rounded to remove float noise."""
    return f"coalesce({finite_or_null(value)}, round(avg({finite_or_null(value)}) {over_clause}, 13))"


def band(value: str) -> str:
    """Build an expression that maps a finite value to its risk band."""
    return f"""(CASE WHEN NOT isfinite({value}) THEN NULL WHEN {value} <= 0.2 THEN 0
        WHEN {value} <= 0.4 THEN 1 WHEN {value} <= 0.6 THEN 2 WHEN {value} > 0.6 THEN 3 END)"""


def band_name(band_index: str) -> str:
    """Build an expression that maps a band index to its name."""
    return f"['Low', 'Moderate', 'High', 'Very High'][{band_index} + 1]"


def parse_number(text: str) -> str:
    """Build an expression that parses a decimal string as a finite double, or null if invalid."""
    value = finite_or_null(f"TRY_CAST(trim({text}, ' ') AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({text}, ' *{DECIMAL_PATTERN} *') THEN {value} END)"


def note(text: str) -> str:
    """Build an expression that cleans a note and replaces null with an empty string."""
    return f"trim(replace(replace(coalesce({text}, ''), '''', ''), ')', ''), ' ')"


def select_cleaned(table: str) -> str:
    """Build a query that selects all columns, parsing and cleaning the ten raw string fields."""
    date_token = "regexp_extract(obs_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')"
    hour = parse_number("obs_time")
    site_columns = ", ".join(
        f"""{parse_number(f"co_{site}")} AS co_{site}, {parse_number(f"co_8h_{site}")} AS co_8h_{site},
        TRY_CAST(trunc({parse_number(f"flag_{site}")}) AS INTEGER) AS flag_{site},
        {note(f"note_{site}")} AS note_{site}"""
        for site in "ab"
    )
    return f"""
    SELECT * REPLACE (
        try_strptime({date_token}, '%d/%m/%Y')::DATE AS obs_date,
        CASE WHEN {hour} BETWEEN 0 AND 23 AND {hour} = floor({hour})
            THEN TRY_CAST({hour} AS INTEGER) END AS obs_time,
        {site_columns})
    FROM {table}"""


def latest_messages(condition: str = "true") -> str:
    """Build a query for the latest live message matching ``condition`` per site and ``hour_at``."""
    return f"""
    SELECT * REPLACE ({finite_or_null("co")} AS co), date_trunc('hour', observed_at)::TIMESTAMP AS hour_at
    FROM live_readings
    WHERE observed_at IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY pair_id, site, hour_at ORDER BY arrived_at DESC, message_id DESC) = 1"""


def trailing_averages(hourly_query: str) -> str:
    """Build a query for the trailing 8-hour mean of ``co`` and its risk band."""
    return f"""
    SELECT *, {band("co_8h")} AS band
    FROM (
        SELECT pair_id, site, hour_at,
               count(co) OVER eight::INTEGER AS n_hours, round(avg(co) OVER eight, 9) AS co_8h
        FROM ({hourly_query})
        WINDOW eight AS (PARTITION BY pair_id, site ORDER BY hour_at
                         RANGE BETWEEN INTERVAL 7 HOURS PRECEDING AND CURRENT ROW))"""


def weighted_metrics(predictions_table: str, group_keys: str) -> str:
    """Build a query for accuracy, weighted precision and weighted F1, grouped by ``group_keys``."""
    return f"""
    WITH true_bands AS (
        SELECT {group_keys}, label AS band, count(*) AS s, count(*) FILTER (label = prediction) AS t
        FROM {predictions_table} GROUP BY {group_keys}, label
    ), predicted_bands AS (
        SELECT {group_keys}, prediction AS band, count(*) AS q FROM {predictions_table} GROUP BY ALL
    )
    SELECT {group_keys}, sum(s)::BIGINT AS n, sum(t) / sum(s) AS accuracy,
           sum(coalesce(s * t / q, 0)) / sum(s) AS weighted_precision,
           sum(2 * s * t / (s + coalesce(q, 0))) / sum(s) AS f1
    FROM true_bands LEFT JOIN predicted_bands USING ({group_keys}, band)
    GROUP BY {group_keys}"""


# CTEs: the latest archive record per pair and hour, in wide format and unpivoted by site.
SITE_HOURS = f"""
hours AS (
    SELECT *, obs_date + to_hours(obs_time) AS hour_at
    FROM hourly_readings
    WHERE obs_date IS NOT NULL AND obs_time BETWEEN 0 AND 23
    QUALIFY row_number() OVER (
        PARTITION BY pair_id, obs_date, obs_time ORDER BY loaded_at DESC, row_id DESC) = 1
), site_hours AS (
    SELECT row_id, pair_id, 'a' AS site, obs_date, obs_time, hour_at, {finite_or_null("co_a")} AS co,
           {finite_or_null("co_8h_a")} AS co_8h, flag_a AS flag, note_a AS note
    FROM hours
    UNION ALL
    SELECT row_id, pair_id, 'b', obs_date, obs_time, hour_at, {finite_or_null("co_b")},
           {finite_or_null("co_8h_b")}, flag_b, note_b
    FROM hours
)"""

# CTE: ``site_hours`` joined to an hourly spine, so missing hours appear as rows with null values.
HOUR_SPINE = """
every_hour AS (
    SELECT *
    FROM (SELECT pair_id, site,
                 unnest(generate_series(min(hour_at), max(hour_at), INTERVAL 1 HOUR)) AS hour_at
          FROM site_hours GROUP BY pair_id, site)
    LEFT JOIN site_hours USING (pair_id, site, hour_at)
)"""

# CTE: the band of every 8-hour value in the archive after mean imputation.
FILLED_BANDS = f"""
filled_bands AS (
    SELECT network_id, site, is_gap, {band("value")} AS band
    FROM (
        SELECT network_id, site, {finite_or_null("co_8h")} IS NULL AS is_gap,
               {fill_with_mean("co_8h", "OVER (PARTITION BY site)")} AS value
        FROM (SELECT network_id, 'a' AS site, co_8h_a AS co_8h FROM hourly_readings
              UNION ALL SELECT network_id, 'b', co_8h_b FROM hourly_readings))
    WHERE value IS NOT NULL
)"""

# CTE: the deduplicated prediction log, excluding rows with invalid bands.
DEDUPLICATED_LOG = """
log AS (
    SELECT DISTINCT ON (log_id) * FROM prediction_log
    WHERE label BETWEEN 0 AND 3 AND prediction BETWEEN 0 AND 3
)"""

_NAMED_FIELDS = ", ".join(
    f"nullif(parts[{position}], '') AS {name}"
    for position, name in enumerate(READING_FIELDS.split(", "), 1)
)


def export_lines(data_line_filter: str) -> str:
    """Build CTEs that split exports into numbered lines, parse the fields and validate the rows."""
    return rf"""
texts AS (
    SELECT file_id, network_id, pair_id, string_split(
        replace(replace(regexp_replace(content, '^\x{{FEFF}}', ''), chr(13) || chr(10), chr(10)),
                chr(13), chr(10)), chr(10)) AS pieces
    FROM export_files
), lines AS (
    SELECT * EXCLUDE (n_pieces)
    FROM (SELECT file_id, network_id, pair_id, len(pieces) AS n_pieces,
                 unnest(range(len(pieces))) AS line_no, unnest(pieces) AS line FROM texts)
    WHERE line <> '' OR line_no < n_pieces - 1
), fields AS (
    SELECT * EXCLUDE (parts), len(parts) AS n_fields, {_NAMED_FIELDS}
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda part: CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
        ) AS parts
        FROM lines WHERE {data_line_filter})
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(line, '[, ]*') THEN 'empty'
                   WHEN n_fields <> 10 THEN 'field_count'
                   WHEN obs_date IS NULL THEN 'bad_date'
                   WHEN obs_time IS NULL THEN 'bad_hour' END AS reason
    FROM ({select_cleaned("fields")})
)"""


EXPORT_LINES = export_lines("line_no BETWEEN 15 AND 3646")
