"""DuckDB reference SQL for the queries in ``csv_files``."""

from barsmith.plans.shared_sql import (
    BARS,
    SAME_DAY_TARGET,
    deduplicate_daily_bars,
    build_features_query,
    finite_or_null,
    build_upsert_query,
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?Z?"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_HEADER = r"regexp_split_to_array(content, '\r?\n')[1]"


def _cast_if_matches(field: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {sql_type}) END"


def _parse_number(field: str) -> str:
    return finite_or_null(_cast_if_matches(field, _DECIMAL_PATTERN, "DOUBLE"))


def _parse_timestamp(field: str) -> str:
    return _cast_if_matches(field, f"{_DATE_PATTERN}({_TIME_PATTERN})?", "TIMESTAMP")


def _data_lines(table: str, key: str) -> str:
    return rf"""
        SELECT {key}, line_no, string_split(line, ',') AS f
        FROM (
            SELECT {key}, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
            FROM (SELECT {key}, regexp_split_to_array(content, '\r?\n') AS lines FROM {table}))
        WHERE line_no > 1 AND line <> ''"""


_PARSED_LINES = f"""
    SELECT file_id, line_no, nullif(f[1], '') AS ticker, {_parse_timestamp("f[2]")} AS timestamp,
        {_parse_number("f[3]")} AS open, {_parse_number("f[4]")} AS close, {_parse_number("f[5]")} AS volume,
        len(f) = 5 AND (f[2] = '' OR timestamp IS NOT NULL) AND (f[3] = '' OR open IS NOT NULL)
            AND (f[4] = '' OR close IS NOT NULL) AND (f[5] = '' OR volume IS NOT NULL) AS good
    FROM ({_data_lines("landed_files", "file_id")})"""

FILE_VALIDATION = f"""
    SELECT file_id, count(line_no) AS data_lines, count(*) FILTER (NOT good) AS bad_lines,
        min(line_no) FILTER (NOT good) AS first_bad_line,
        count(*) FILTER (good AND (ticker IS NULL OR timestamp IS NULL)) AS null_key_lines,
        CASE WHEN data_lines = 0 THEN 'empty' WHEN bad_lines > 0 THEN 'refused' ELSE 'accepted' END
            AS status
    FROM landed_files LEFT JOIN ({_PARSED_LINES}) USING (file_id) GROUP BY file_id"""

TYPED_LINES = f"""
    SELECT file_id, ticker, timestamp, open, close, volume FROM ({_PARSED_LINES})
    QUALIFY bool_and(good) OVER (PARTITION BY file_id)"""

INFERRED_COLUMNS = f"""
    WITH names AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS column_no,
            unnest(header) AS column_name
        FROM (SELECT file_id, string_split({_HEADER}, ',') AS header FROM landed_files)
        WHERE header <> ['']),
    fields AS (
        SELECT file_id, generate_subscripts(f, 1) AS column_no, nullif(unnest(f), '') AS v
        FROM ({_data_lines("landed_files", "file_id")}))
    SELECT file_id, column_no::INT AS column_no, column_name, count(v) AS n_values,
        CASE count(v)
            WHEN 0 THEN 'string'
            WHEN count({_cast_if_matches("v", "[+-]?[0-9]+", "BIGINT")}) THEN 'bigint'
            WHEN count({_parse_number("v")}) THEN 'double'
            WHEN count({_cast_if_matches("v", _DATE_PATTERN, "DATE")}) THEN 'date'
            WHEN count({_parse_timestamp("v")}) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
    FROM names LEFT JOIN fields USING (file_id, column_no) GROUP BY 1, 2, 3"""

DEDUPLICATED_FILE_BARS = deduplicate_daily_bars(TYPED_LINES, "file_id")

BARS_AFTER_CSV_UPSERT = build_upsert_query(DEDUPLICATED_FILE_BARS)

BARS_AFTER_CSV_APPEND = f"""
    {BARS} UNION ALL
    SELECT * EXCLUDE (file_id) FROM ({TYPED_LINES})
    WHERE file_id IN (
        SELECT file_id FROM landed_files WHERE {_HEADER} = 'ticker,timestamp,open,close,volume')"""

_VALIDATED_HEADERS = f"""
    SELECT *, missing = [] AND list_unique(names) = len(names) AS accepted
    FROM (
        SELECT *, 'return' IN names AS has_return, 'target' IN names AS has_target,
            [n FOR n IN ['ticker', 'timestamp', 'open', 'close', 'volume']
                IF n NOT IN names AND NOT (n = 'open' AND 'return' IN names)] AS missing
        FROM (
            SELECT upload_id,
                [lower(trim(n, ' ' || chr(9))) FOR n IN string_split({_HEADER}, ',')] AS names
            FROM analyst_uploads))"""

UPLOAD_HEADERS = f"""
    SELECT upload_id, array_to_string(names, ',') AS column_names, has_return, has_target,
        coalesce(array_to_string(missing, ','), '') AS missing_columns, accepted,
        count(line_no) AS data_lines
    FROM ({_VALIDATED_HEADERS}) LEFT JOIN ({_data_lines("analyst_uploads", "upload_id")}) USING (upload_id)
    GROUP BY ALL"""


def _field_by_name(name: str) -> str:
    return f"f[list_position(names, '{name}')]"


_UPLOAD_ROWS = f"""
    SELECT upload_id, line_no::INT AS line_no, has_return, has_target,
        nullif({_field_by_name("ticker")}, '') AS ticker, {_parse_timestamp(_field_by_name("timestamp"))} AS timestamp,
        {_parse_number(_field_by_name("close"))} AS close, {_parse_number(_field_by_name("volume"))} AS volume,
        {_parse_number(_field_by_name("return"))} AS own_return,
        CASE {_field_by_name("target")} WHEN '0' THEN 0 WHEN '1' THEN 1 END AS own_target
    FROM ({_VALIDATED_HEADERS}) JOIN ({_data_lines("analyst_uploads", "upload_id")}) USING (upload_id)
    WHERE accepted AND ticker IS NOT NULL AND timestamp IS NOT NULL"""

_FEATURED_UPLOAD_ROWS = build_features_query(
    _UPLOAD_ROWS,
    "upload_id, ticker",
    "timestamp, line_no",
    "if(has_return, own_return, {derived})",
)

FEATURED_UPLOADS = f"""
    SELECT *, if(has_target, own_target, {SAME_DAY_TARGET}) AS target
    FROM ({_FEATURED_UPLOAD_ROWS})"""

PREPARED_UPLOADS = f"""
    SELECT upload_id, line_no, ticker, timestamp, daily_return, target, return_lag1, volatility_5d,
        volatility_20d
    FROM ({FEATURED_UPLOADS})"""
