"""Reference SQL (DuckDB dialect) for the parsing and cleaning jobs.

Each constant states, over the raw tables registered as views under their own names, what
the corresponding DataFrame job returns. The tests run both and compare them; the SQL is
written independently from the DataFrame code, as a second reading of the same rules.
"""

from __future__ import annotations

# Split a line into fields: each field is a quoted run or a comma-free run, then a comma.
FIELDS = "regexp_extract_all({line} || ',', '(\"[^\"]*\"|[^,]*),', 1)"
UNQUOTE = "regexp_replace({f}, '^\"(.*)\"$', '\\1')"
STRIP = "regexp_replace({v}, '^\\s+|\\s+$', '', 'g')"
DECIMAL = (
    "CASE WHEN regexp_full_match(" + STRIP + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN CAST(" + STRIP + " AS DOUBLE) END"
)
READING_VALUE = (
    "CASE WHEN regexp_full_match({v}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*') "
    "THEN CAST(" + STRIP + " AS DOUBLE) + 0.0 END"
)
YYYYMMDD = "CASE WHEN regexp_full_match({v}, '[0-9]{{8}}') THEN CAST(try_strptime({v}, '%Y%m%d') AS DATE) END"


def fields(line: str) -> str:
    return FIELDS.format(line=line)


def unquote(f: str) -> str:
    return UNQUOTE.format(f=f)


def decimal(v: str) -> str:
    return DECIMAL.format(v=v)


def reading_value(v: str) -> str:
    return READING_VALUE.format(v=v)


def yyyymmdd(v: str) -> str:
    return YYYYMMDD.format(v=v)


SCAN_PLACES_CTE = f"""
place_text AS (
    SELECT line_no, regexp_replace(line, '\\r$', '') AS l FROM place_list
),
place_fields AS (
    SELECT line_no, {fields('l')} AS f
    FROM place_text WHERE l <> 'name,place,longitude,latitude,elevation'
),
scan_places AS (
    SELECT line_no,
           {unquote('f[1]')} AS name,
           {unquote('f[2]')} AS place,
           {decimal(unquote('f[3]'))} AS latitude,
           {decimal(unquote('f[4]'))} AS longitude,
           {decimal(unquote('f[5]'))} AS elevation
    FROM place_fields
),
places AS (
    SELECT * FROM scan_places WHERE place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY line_no) = 1
)"""

SCAN_STATIONS_CTE = f"""
scan_stations AS (
    SELECT line_no,
           trim(substr(line, 1, 11)) AS stn_id,
           trim(substr(line, 42, 30)) AS name,
           {decimal('substr(line, 13, 8)')} AS latitude,
           {decimal('substr(line, 22, 9)')} AS longitude,
           CASE WHEN {decimal('substr(line, 32, 6)')} <> -999.9 THEN {decimal('substr(line, 32, 6)')} END AS elevation
    FROM station_catalog
)"""

SCAN_PLACES_SQL = f"WITH {SCAN_PLACES_CTE} SELECT line_no, name, place, latitude, longitude, elevation FROM scan_places"

DROP_HEADER_LINES_SQL = """
SELECT line_no, line FROM place_list
WHERE regexp_replace(line, '\\r$', '') <> 'name,place,longitude,latitude,elevation'
"""

SCAN_STATIONS_SQL = f"WITH {SCAN_STATIONS_CTE} SELECT * FROM scan_stations"

SCAN_OBSERVATIONS_SQL = f"""
WITH feed_text AS (
    SELECT file_name, line_no, arrived_at, line,
           regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS l
    FROM reading_feed
),
feed_fields AS (SELECT *, {fields('l')} AS f FROM feed_text)
SELECT file_name, line_no, arrived_at,
       nullif({unquote('f[1]')}, '') AS stn_id,
       nullif({unquote('f[2]')}, '') AS rec_date,
       nullif({unquote('f[3]')}, '') AS element,
       nullif({unquote('f[4]')}, '') AS value
FROM feed_fields
WHERE line <> '' AND coalesce({unquote('f[1]')}, '') <> 'ID'
"""

CLEAN_READINGS_SQL = f"""
SELECT seq, {reading_value('value')} AS value_num,
       coalesce({reading_value('value')} = -999, true) AS is_missing
FROM readings
"""

INVALID_READINGS_SQL = f"""
WITH {SCAN_STATIONS_CTE},
known AS (SELECT DISTINCT stn_id FROM scan_stations),
checked AS (
    SELECT r.seq, r.stn_id,
      CASE
        WHEN r.element IS NULL THEN 'null_element'
        WHEN NOT (substr(r.rec_date, 1, 4) = '2015' AND {yyyymmdd('r.rec_date')} IS NOT NULL) THEN 'bad_date'
        WHEN {reading_value('r.value')} IS NULL THEN 'bad_value'
        WHEN {reading_value('r.value')} = -999 THEN 'missing'
        WHEN k.stn_id IS NULL THEN 'unknown_station'
      END AS reason
    FROM readings r LEFT JOIN known k ON r.stn_id = k.stn_id
)
SELECT seq, stn_id, reason FROM checked WHERE reason IS NOT NULL
"""

PARSE_REPORT_DATES_SQL = f"""
SELECT request_id,
       {yyyymmdd('report_date')} AS parsed_date,
       CASE WHEN report_date IS NULL THEN 'missing'
            WHEN {yyyymmdd('report_date')} IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS status
FROM report_requests
"""

SAMPLE_REPORT_DATES_SQL = """
SELECT request_id,
       CAST(DATE '3018-09-23' + CAST(('0x' || substr(md5('42|date|' || CAST(request_id AS VARCHAR)), 1, 8))::BIGINT % 1102 AS INTEGER) AS DATE) AS report_date
FROM report_requests WHERE report_date IS NULL
"""
