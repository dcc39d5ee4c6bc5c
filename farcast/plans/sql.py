"""Reference SQL (DuckDB dialect) for the report and analytics jobs."""

from __future__ import annotations

from farcast.functions.measures import EXPONENT
from farcast.operators.sql import (
    ELEMENTS,
    FIRST_READING_CTE,
    MATCHES_CTE,
    STATION_DAY_WIDE_SQL,
    place_pivot_cte,
)
from farcast.sources.sql import (
    INVALID_READINGS_SQL,
    SCAN_PLACES_CTE,
    SCAN_STATIONS_CTE,
    STRIP,
    fields,
    reading_value,
    unquote,
    yyyymmdd,
)


def strip(v: str) -> str:
    return STRIP.format(v=v)


def draw(salt: str, n: int, place: str, date_text: str) -> str:
    """The reproducible draw for a place and a yyyyMMdd date text."""
    key = f"'42|{salt}|' || {place} || '|' || {date_text}"
    return f"(('0x' || substr(md5({key}), 1, 8))::BIGINT % {n})"


def whole_months(a: str, b: str) -> str:
    m = f"((year({b}) - year({a})) * 12 + month({b}) - month({a}))"
    return f"CAST({m} - CASE WHEN CAST({a} + to_months(CAST({m} AS INTEGER)) AS DATE) > {b} THEN 1 ELSE 0 END AS INTEGER)"


START, END = "DATE '3018-09-23'", "DATE '3021-09-29'"


def daily_report_sql(report_date: str = "30200920") -> str:
    """The flagship report for one date (yyyyMMdd), valid pressures only."""
    y, m, d = report_date[:4], report_date[4:6], report_date[6:]
    day_key = f"2015{m}{d}"
    date_lit = f"DATE '{y}-{m}-{d}'"
    return f"""
WITH {place_pivot_cte(day_key)},
base AS (
    SELECT p.place, p.latitude, p.longitude, p.elevation,
           v.tavg, v.tmax, v.tmin, v.prcp, v.snow, v.snwd
    FROM places p LEFT JOIN place_values v ON p.place = v.place
),
temps AS (
    SELECT *,
           coalesce(tavg, tmax, tmin, CAST(15 + {draw('temp', 20, 'place', repr(report_date))} AS DOUBLE)) AS temperature_raw,
           CASE WHEN tavg IS NOT NULL THEN 'TAVG' WHEN tmax IS NOT NULL THEN 'TMAX'
                WHEN tmin IS NOT NULL THEN 'TMIN' ELSE 'imputed' END AS temp_source
    FROM base
),
final AS (
    SELECT *,
           CASE WHEN abs(temperature_raw * 1.2e0) > 50 THEN temperature_raw * 1.2e0 / 10 ELSE temperature_raw * 1.2e0 END AS temperature
    FROM temps
),
measured AS (
    SELECT *,
           101325e0 * pow(1 - 0.0065e0 * elevation / 288.15e0, {EXPONENT!r}) * 288.15e0 / (273.15e0 + temperature) AS pressure_pa,
           CASE WHEN coalesce(snow > 0, false) OR coalesce(snwd > 0, false) THEN 'Snow'
                WHEN coalesce(prcp > 0, false) THEN 'Rain' ELSE 'Sunny' END AS condition,
           CAST(20 + {draw('humidity', 70, 'place', repr(report_date))} AS DOUBLE) AS humidity,
           {draw('minute', 720, 'place', repr(report_date))} AS minute
    FROM final
)
SELECT place, {date_lit} AS report_date,
       '{y}-{m}-{d} ' || lpad(CAST(minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(minute % 60 AS VARCHAR), 2, '0') || ':00' AS report_time,
       latitude, longitude, elevation, condition, temperature, temp_source, pressure_pa, humidity
FROM measured
WHERE pressure_pa IS NOT NULL AND NOT isnan(pressure_pa) AND pressure_pa > 0
"""


DAILY_REPORT_SQL = daily_report_sql()

PARSED_OK_CTE = f"""
parsed AS (
    SELECT request_id, {yyyymmdd('report_date')} AS d FROM report_requests
    WHERE {yyyymmdd('report_date')} IS NOT NULL
)"""

BASELINE_DATE_SQL = f"""
WITH {PARSED_OK_CTE}
SELECT request_id, '2015' || strftime(d, '%m%d') AS day_key FROM parsed
"""

WARMING_PHASE_SQL = f"""
WITH {PARSED_OK_CTE}
SELECT request_id,
       CASE WHEN d < {START} THEN 'before' WHEN d <= {END} THEN 'during' ELSE 'after' END AS phase,
       CASE WHEN d < {START} THEN {whole_months('d', START)}
            WHEN d <= {END} THEN {whole_months('d', END)}
            ELSE {whole_months(END, 'd')} END AS months_to_boundary
FROM parsed
"""

IMPACT_MONTHS_SQL = f"""
WITH {PARSED_OK_CTE}
SELECT request_id,
       CASE WHEN d < {START} THEN 0 WHEN d <= {END} THEN {whole_months('d', END)} ELSE 36 END AS impact_months,
       {whole_months(START, f'least(greatest(d, {START}), {END})')} AS elapsed_months
FROM parsed
"""

TEMPERATURE_FALLBACK_SQL = f"""
WITH wide AS ({STATION_DAY_WIDE_SQL})
SELECT stn_id, rec_date, coalesce(tavg, tmax, tmin) AS temperature_raw,
       CASE WHEN tavg IS NOT NULL THEN 'TAVG' WHEN tmax IS NOT NULL THEN 'TMAX'
            WHEN tmin IS NOT NULL THEN 'TMIN' END AS temp_source
FROM wide
"""

CLASSIFY_CONDITION_SQL = f"""
WITH wide AS ({STATION_DAY_WIDE_SQL})
SELECT stn_id, rec_date,
       CASE WHEN coalesce(snow > 0, false) OR coalesce(snwd > 0, false) THEN 'Snow'
            WHEN coalesce(prcp > 0, false) THEN 'Rain' ELSE 'Sunny' END AS condition
FROM wide
"""

RESCALE_EXTREMES_SQL = f"""
WITH fb AS ({TEMPERATURE_FALLBACK_SQL})
SELECT stn_id, rec_date,
       CASE WHEN abs(temperature_raw * 1.2e0) > 50 THEN temperature_raw * 1.2e0 / 10
            ELSE temperature_raw * 1.2e0 END AS temperature
FROM fb WHERE temperature_raw IS NOT NULL
"""

MONTHLY_STATION_CLIMATE_SQL = f"""
WITH wide AS ({STATION_DAY_WIDE_SQL}),
days AS (
    SELECT stn_id, CAST(substr(rec_date, 5, 2) AS INTEGER) AS month,
           coalesce(tavg, tmax, tmin) AS t,
           CASE WHEN coalesce(snow > 0, false) OR coalesce(snwd > 0, false) THEN 'Snow'
                WHEN coalesce(prcp > 0, false) THEN 'Rain' ELSE 'Sunny' END AS condition
    FROM wide
    WHERE substr(rec_date, 1, 4) = '2015' AND {yyyymmdd('rec_date')} IS NOT NULL
)
SELECT stn_id, month, count(*) AS days, avg(t) AS mean_temperature,
       count(*) FILTER (WHERE condition = 'Rain') AS rain_days,
       count(*) FILTER (WHERE condition = 'Snow') AS snow_days
FROM days GROUP BY stn_id, month
"""

STATION_COVERAGE_SQL = f"""
WITH {FIRST_READING_CTE},
stations AS (SELECT DISTINCT trim(substr(line, 1, 11)) AS stn_id FROM station_catalog),
grid AS (
    SELECT stn_id, element FROM stations,
    (VALUES ('TAVG'), ('TMAX'), ('TMIN'), ('PRCP'), ('SNOW'), ('SNWD')) e(element)
),
days AS (
    SELECT stn_id, element, count(DISTINCT rec_date) AS days FROM first_value
    WHERE value <> -999 AND substr(rec_date, 1, 4) = '2015' AND {yyyymmdd('rec_date')} IS NOT NULL
    GROUP BY stn_id, element
),
rows AS (SELECT stn_id, element, count(*) AS rows FROM readings GROUP BY stn_id, element)
SELECT g.stn_id, g.element, coalesce(d.days, 0) AS days, coalesce(r.rows, 0) AS rows,
       coalesce(d.days, 0) / 365.0 AS coverage
FROM grid g LEFT JOIN days d USING (stn_id, element) LEFT JOIN rows r USING (stn_id, element)
"""

REQUEST_SUMMARY_SQL = f"""
WITH r AS (
    SELECT request_id, place, strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
           {yyyymmdd('report_date')} AS d,
           CASE WHEN report_date IS NULL THEN 'missing'
                WHEN {yyyymmdd('report_date')} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
    FROM report_requests
)
SELECT month, status,
       CASE WHEN status = 'ok' THEN
            CASE WHEN d < {START} THEN 'before' WHEN d <= {END} THEN 'during' ELSE 'after' END END AS phase,
       count(*) AS requests, count(*) FILTER (WHERE place IS NULL) AS all_places,
       count(DISTINCT place) AS distinct_places
FROM r GROUP BY ALL
"""


# ---------------------------------------------------------------- many places and dates

PLACE_DAYS_CTE = f"""
{MATCHES_CTE},
all_obs AS (
    SELECT m.place, r.rec_date, r.seq, r.element, {reading_value('r.value')} AS v
    FROM readings r JOIN (SELECT DISTINCT place, stn_id FROM matches) m ON r.stn_id = m.stn_id
    WHERE r.element IN {ELEMENTS}
),
all_first AS (
    SELECT place, rec_date, element, v FROM all_obs WHERE v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place, rec_date, element ORDER BY seq) = 1
),
place_days AS (
    SELECT place, rec_date,
           max(CASE WHEN element = 'TAVG' THEN nullif(v, -999) END) AS tavg,
           max(CASE WHEN element = 'TMAX' THEN nullif(v, -999) END) AS tmax,
           max(CASE WHEN element = 'TMIN' THEN nullif(v, -999) END) AS tmin,
           max(CASE WHEN element = 'PRCP' THEN nullif(v, -999) END) AS prcp,
           max(CASE WHEN element = 'SNOW' THEN nullif(v, -999) END) AS snow,
           max(CASE WHEN element = 'SNWD' THEN nullif(v, -999) END) AS snwd
    FROM all_first GROUP BY place, rec_date
)"""


def report_measures_cte(
    grid_sql: str, warming: str = "flat", values: str = "place_days", by_run: bool = False
) -> str:
    """CTEs from a grid query (place, report_date, any extra columns) to 'measured'.

    measured holds every report measure of each grid row, valid pressure or not, with
    ok telling whether the pressure is a positive number. values names the place-day
    table (PLACE_DAYS_CTE's place_days by default); with by_run, grid and values both
    carry a run column and rows of one run read only that run's values.
    """
    run_match = " AND v.run = g.run" if by_run else ""
    if warming == "flat":
        temperature = (
            "CASE WHEN abs(temperature_raw * 1.2e0) > 50 THEN temperature_raw * 1.2e0 / 10 "
            "ELSE temperature_raw * 1.2e0 END"
        )
    else:
        temperature = (
            "CASE WHEN abs(temperature_raw) > 50 THEN temperature_raw / 10 ELSE temperature_raw END"
            " + 5e0 * elapsed_months / 36"
        )
    return f"""
grid AS ({grid_sql}),
keyed AS (
    SELECT g.*, p.latitude, p.longitude, p.elevation,
           v.tavg, v.tmax, v.tmin, v.prcp, v.snow, v.snwd,
           strftime(g.report_date, '%Y%m%d') AS dtext,
           {whole_months(START, f'least(greatest(g.report_date, {START}), {END})')} AS elapsed_months
    FROM grid g JOIN places p ON g.place = p.place
    LEFT JOIN {values} v ON v.place = g.place AND v.rec_date = '2015' || strftime(g.report_date, '%m%d'){run_match}
),
temps AS (
    SELECT *,
           coalesce(tavg, tmax, tmin, CAST(15 + {draw('temp', 20, 'place', 'dtext')} AS DOUBLE)) AS temperature_raw,
           CASE WHEN tavg IS NOT NULL THEN 'TAVG' WHEN tmax IS NOT NULL THEN 'TMAX'
                WHEN tmin IS NOT NULL THEN 'TMIN' ELSE 'imputed' END AS temp_source
    FROM keyed
),
warmed AS (SELECT *, {temperature} AS temperature FROM temps),
priced AS (
    SELECT *,
           101325e0 * pow(1 - 0.0065e0 * elevation / 288.15e0, {EXPONENT!r}) * 288.15e0 / (273.15e0 + temperature) AS pressure_pa,
           {draw('minute', 720, 'place', 'dtext')} AS minute
    FROM warmed
),
measured AS (
    SELECT *,
           coalesce(pressure_pa IS NOT NULL AND NOT isnan(pressure_pa) AND pressure_pa > 0, false) AS ok,
           CASE WHEN coalesce(snow > 0, false) OR coalesce(snwd > 0, false) THEN 'Snow'
                WHEN coalesce(prcp > 0, false) THEN 'Rain' ELSE 'Sunny' END AS condition,
           CAST(20 + {draw('humidity', 70, 'place', 'dtext')} AS DOUBLE) AS humidity,
           strftime(report_date, '%Y-%m-%d') || ' ' || lpad(CAST(minute // 60 AS VARCHAR), 2, '0') || ':'
               || lpad(CAST(minute % 60 AS VARCHAR), 2, '0') || ':00' AS report_time
    FROM priced
)"""


REPORT_SELECT = (
    "place, report_date, report_time, latitude, longitude, elevation, condition, "
    "temperature, temp_source, pressure_pa, humidity"
)


def one_date_grid(report_date: str) -> str:
    """Every report place on one date given as yyyyMMdd."""
    return f"SELECT place, DATE '{report_date[:4]}-{report_date[4:6]}-{report_date[6:]}' AS report_date FROM places"


def one_date_frame_sql(select: str, report_date: str = "30200920", where: str = "true", warming: str = "flat") -> str:
    return f"""
WITH {PLACE_DAYS_CTE},
{report_measures_cte(one_date_grid(report_date), warming)}
SELECT {select} FROM measured WHERE {where}
"""


IMPUTE_TEMPERATURE_SQL = one_date_frame_sql("place, temperature_raw, temp_source")

BAROMETRIC_PRESSURE_SQL = one_date_frame_sql("place, elevation, temperature, pressure_pa")

VALIDATE_PRESSURE_SQL = one_date_frame_sql("place, pressure_pa, ok")

PROGRESSIVE_WARMING_SQL = one_date_frame_sql("place, elapsed_months, temperature", warming="progressive")

FILL_HUMIDITY_SQL = one_date_frame_sql("place, humidity")

ASSIGN_TIME_OF_DAY_SQL = one_date_frame_sql("place, report_time")

ERA_TIMESTAMP_SQL = one_date_frame_sql("place, 'T.A.' || report_time AS era_time")

PROGRESSIVE_DAILY_REPORT_SQL = one_date_frame_sql(REPORT_SELECT, where="ok", warming="progressive")

HOTTEST_PLACES_SQL = f"""
WITH {PLACE_DAYS_CTE},
{report_measures_cte(one_date_grid("30200920"))}
SELECT CAST(row_number() OVER (ORDER BY temperature DESC, place ASC) AS INTEGER) AS rank,
       place, temperature, temp_source, condition
FROM measured WHERE ok
QUALIFY rank <= 10
"""


def sampled_date_report_sql(run: int = 0) -> str:
    """The daily report on the sampled date of a numbered run."""
    from farcast.functions.draws import run_date

    return one_date_frame_sql(REPORT_SELECT, run_date(run).strftime("%Y%m%d"), where="ok")


SAMPLED_DATE_REPORT_SQL = sampled_date_report_sql()


def two_decimals_sql(x: str, label: str | None = None) -> str:
    """Two decimals rounded half away from zero from the shortest decimal form of x.

    A negative number that rounds to zero keeps its minus sign; null gives ''.
    """
    rounded = f"printf('%.2f', round(CAST(CAST({x} AS DOUBLE) AS VARCHAR)::DECIMAL(38, 12), 2))"
    signed = f"CASE WHEN {x} < 0 AND NOT starts_with({rounded}, '-') THEN '-' || {rounded} ELSE {rounded} END"
    text = signed if label is None else f"{signed} || ' {label}'"
    return f"coalesce({text}, '')"


FORMATTED_CTE = f"""
{PLACE_DAYS_CTE},
{report_measures_cte(one_date_grid("30200920"))},
formatted AS (
    SELECT place, condition, 'T.A.' || report_time AS era_time,
           {two_decimals_sql('latitude')} AS latitude_text,
           {two_decimals_sql('longitude')} AS longitude_text,
           {two_decimals_sql('elevation', 'mts')} AS elevation_text,
           {two_decimals_sql('temperature', 'Celsius')} AS temperature_text,
           {two_decimals_sql('pressure_pa', 'hPa')} AS pressure_text,
           {two_decimals_sql('humidity', 'Percent')} AS humidity_text
    FROM measured WHERE ok
)"""

FORMAT_MEASURES_SQL = f"""
WITH {FORMATTED_CTE}
SELECT place, latitude_text, longitude_text, elevation_text, temperature_text, pressure_text, humidity_text
FROM formatted
"""

REPORT_LINES_SQL = f"""
WITH {FORMATTED_CTE}
SELECT place,
       replace(replace(coalesce(place, '') || '|' || latitude_text || ',' || longitude_text || ',' || elevation_text
               || '|' || era_time || '|' || coalesce(condition, '') || '|' || temperature_text || '|'
               || pressure_text || '|' || humidity_text, '[', ''), ']', '') AS line
FROM formatted
"""

WINDOW_GRID = (
    "SELECT p.place, CAST(t.d AS DATE) AS report_date FROM places p, "
    f"generate_series({START}, {END}, INTERVAL 1 DAY) t(d)"
)

REPORT_BACKFILL_SQL = f"""
WITH {PLACE_DAYS_CTE},
{report_measures_cte(WINDOW_GRID)}
SELECT {REPORT_SELECT} FROM measured WHERE ok
"""

CONDITION_CALENDAR_SQL = f"""
WITH {PLACE_DAYS_CTE},
{report_measures_cte(WINDOW_GRID)}
SELECT report_date, condition, temp_source, count(*) AS places, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM measured WHERE ok
GROUP BY report_date, condition, temp_source
"""

PLACE_HISTORY_REPORT_SQL = f"""
WITH {PLACE_DAYS_CTE},
first_place AS (SELECT place FROM scan_places ORDER BY line_no LIMIT 1),
{report_measures_cte(WINDOW_GRID + " WHERE p.place = (SELECT place FROM first_place)")}
SELECT place, report_date, condition, temperature, temp_source, pressure_pa, humidity,
       CASE WHEN report_date < {START} THEN 0 WHEN report_date <= {END} THEN {whole_months('report_date', END)}
            ELSE 36 END AS impact_months,
       elapsed_months
FROM measured WHERE ok
"""

REQUEST_GRID = f"""
WITH req AS (
    SELECT request_id, place,
           CASE WHEN report_date IS NULL THEN 'missing'
                WHEN {yyyymmdd('report_date')} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status,
           CASE WHEN report_date IS NULL
                THEN CAST({START} + CAST(('0x' || substr(md5('42|date|' || CAST(request_id AS VARCHAR)), 1, 8))::BIGINT % 1102 AS INTEGER) AS DATE)
                ELSE {yyyymmdd('report_date')} END AS d
    FROM report_requests
)
SELECT r.request_id, p.place, r.d AS report_date
FROM req r JOIN places p ON r.place IS NULL OR r.place = p.place
WHERE r.status IN ('ok', 'missing')
"""

REQUESTED_REPORTS_SQL = f"""
WITH {PLACE_DAYS_CTE},
{report_measures_cte(REQUEST_GRID)}
SELECT request_id, {REPORT_SELECT} FROM measured WHERE ok
"""

PLACE_DAY_WEATHER_SQL = f"""
WITH {PLACE_DAYS_CTE},
days AS (
    SELECT strftime(CAST(d AS DATE), '%Y%m%d') AS day_key
    FROM generate_series(DATE '2015-01-01', DATE '2015-12-31', INTERVAL 1 DAY) t(d)
),
joined AS (
    SELECT p.place, k.day_key, coalesce(v.tavg, v.tmax, v.tmin) AS temperature_raw,
           CASE WHEN v.tavg IS NOT NULL THEN 'TAVG' WHEN v.tmax IS NOT NULL THEN 'TMAX'
                WHEN v.tmin IS NOT NULL THEN 'TMIN' END AS temp_source,
           v.prcp, v.snow, v.snwd
    FROM places p CROSS JOIN days k
    LEFT JOIN place_days v ON v.place = p.place AND v.rec_date = k.day_key
)
SELECT place, day_key, temperature_raw, temp_source,
       CASE WHEN abs(temperature_raw * 1.2e0) > 50 THEN temperature_raw * 1.2e0 / 10
            ELSE temperature_raw * 1.2e0 END AS temperature,
       CASE WHEN coalesce(snow > 0, false) OR coalesce(snwd > 0, false) THEN 'Snow'
            WHEN coalesce(prcp > 0, false) THEN 'Rain' ELSE 'Sunny' END AS condition
FROM joined
"""

# ---------------------------------------------------------------- readings tables

OBSERVATIONS_ON_DATE_SQL = """
SELECT seq, stn_id, rec_date, element, value, m_flag, q_flag, s_flag, obs_time
FROM readings WHERE rec_date = '20150920'
"""

SELECT_READINGS_SQL = f"""
WITH {MATCHES_CTE},
first_place AS (SELECT place FROM scan_places ORDER BY line_no LIMIT 1)
SELECT m.place, r.seq, r.element, r.value
FROM readings r JOIN (SELECT DISTINCT place, stn_id FROM matches) m ON r.stn_id = m.stn_id
WHERE r.rec_date = '20150920' AND r.element IN {ELEMENTS} AND m.place = (SELECT place FROM first_place)
"""

APPLY_WARMING_SQL = f"""
WITH fb AS ({TEMPERATURE_FALLBACK_SQL})
SELECT stn_id, rec_date, temperature_raw * 1.2e0 AS warmed FROM fb WHERE temperature_raw IS NOT NULL
"""

LOAD_READINGS_SQL = f"""
WITH bad AS ({INVALID_READINGS_SQL})
SELECT seq, stn_id, CAST(strptime(rec_date, '%Y%m%d') AS DATE) AS rec_date, element,
       {reading_value('value')} AS value, m_flag, q_flag, s_flag, obs_time
FROM readings WHERE seq NOT IN (SELECT seq FROM bad)
"""

# ---------------------------------------------------------------- models

TRAINING_CTE = f"""
wide AS ({STATION_DAY_WIDE_SQL}),
train AS (
    SELECT tavg AS y, tmax AS u, tmin AS v FROM wide
    WHERE substr(rec_date, 1, 4) = '2015' AND {yyyymmdd('rec_date')} IS NOT NULL
      AND tavg BETWEEN -900 AND 600 AND tmax BETWEEN -900 AND 600 AND tmin BETWEEN -900 AND 600
),
moments AS (
    SELECT count(*) AS n, covar_pop(u, u) AS uu, covar_pop(u, v) AS uv, covar_pop(v, v) AS vv,
           covar_pop(u, y) AS uy, covar_pop(v, y) AS vy, avg(y) AS my, avg(u) AS mu, avg(v) AS mv
    FROM train
),
solved AS (
    SELECT n, mu, mv, my,
           (uy * vv - vy * uv) / (uu * vv - uv * uv) AS b,
           (vy * uu - uy * uv) / (uu * vv - uv * uv) AS c
    FROM moments
),
model AS (
    SELECT n, CASE WHEN n >= 3 THEN my - b * mu - c * mv END AS a,
           CASE WHEN n >= 3 THEN b END AS b, CASE WHEN n >= 3 THEN c END AS c
    FROM solved
)"""

LEARN_TAVG_FROM_EXTREMES_SQL = f"""
WITH {FIRST_READING_CTE},
{TRAINING_CTE}
SELECT m.n, m.a, m.b, m.c,
       CASE WHEN m.n >= 3 THEN (SELECT sqrt(avg(pow(y - (m.a + m.b * u + m.c * v), 2))) FROM train) END AS rmse
FROM model m
"""

IMPUTE_TAVG_LEARNED_SQL = f"""
WITH {FIRST_READING_CTE},
{TRAINING_CTE}
SELECT w.stn_id, w.rec_date, m.a + m.b * w.tmax + m.c * w.tmin AS predicted_tavg
FROM wide w, model m
WHERE m.n >= 3 AND w.tavg IS NULL AND w.tmax BETWEEN -900 AND 600 AND w.tmin BETWEEN -900 AND 600
"""

NEAREST_STATION_MATCH_SQL = f"""
WITH {SCAN_PLACES_CTE},
{SCAN_STATIONS_CTE},
p AS (SELECT place, latitude AS lat, longitude AS lon FROM places
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90),
s AS (SELECT line_no, stn_id, name, latitude AS lat, longitude AS lon FROM scan_stations
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90),
d AS (
    SELECT p.place, s.stn_id, s.name AS station_name, s.line_no,
           2 * 6371.0e0 * asin(least(1e0, sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS distance_km
    FROM p, s
)
SELECT place, stn_id, station_name, distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance_km, stn_id, line_no) = 1
"""

STATION_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {SCAN_STATIONS_CTE},
links AS (SELECT DISTINCT stn_id, name FROM scan_stations WHERE name <> ''),
ids AS (SELECT DISTINCT stn_id FROM scan_stations),
pairs AS (SELECT DISTINCT a.stn_id AS a, b.stn_id AS b FROM links a JOIN links b ON a.name = b.name),
reach(a, b) AS (
    SELECT stn_id, stn_id FROM ids
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
),
grp AS (SELECT a AS stn_id, min(b) AS group_id FROM reach GROUP BY a),
sizes AS (SELECT group_id, count(*) AS group_size FROM grp GROUP BY group_id),
names AS (
    SELECT g.group_id, count(DISTINCT l.name) AS names
    FROM grp g JOIN links l ON l.stn_id = g.stn_id GROUP BY g.group_id
)
SELECT g.stn_id, g.group_id, s.group_size, coalesce(n.names, 0) AS names
FROM grp g JOIN sizes s USING (group_id) LEFT JOIN names n USING (group_id)
"""

# ---------------------------------------------------------------- feed

FEED_LINES_CTE = f"""
feed_text AS (
    SELECT file_name, line_no, arrived_at, line,
           regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS l
    FROM reading_feed
),
feed_fields AS (SELECT *, {fields('l')} AS f FROM feed_text),
scanned AS (
    SELECT file_name, line_no, arrived_at,
           nullif({unquote('f[1]')}, '') AS stn_id, nullif({unquote('f[2]')}, '') AS rec_date,
           nullif({unquote('f[3]')}, '') AS element, nullif({unquote('f[4]')}, '') AS value
    FROM feed_fields
    WHERE line <> '' AND coalesce({unquote('f[1]')}, '') <> 'ID'
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY arrived_at) = 1
),
trimmed AS (
    SELECT file_name, line_no, arrived_at,
           nullif({strip('stn_id')}, '') AS stn_id, nullif({strip('rec_date')}, '') AS rec_date,
           nullif({strip('element')}, '') AS element, {reading_value('value')} AS value
    FROM scanned
),
classified AS (
    SELECT *, CAST(arrived_at AS DATE) AS arrival_day,
           coalesce(stn_id IS NOT NULL AND element IS NOT NULL AND value IS NOT NULL
                    AND substr(rec_date, 1, 4) = '2015' AND {yyyymmdd('rec_date')} IS NOT NULL, false) AS valid
    FROM trimmed
)"""

INGEST_READING_FEED_SQL = f"""
WITH {FIRST_READING_CTE},
{FEED_LINES_CTE},
candidates AS (
    SELECT stn_id, rec_date, element, value, 'feed' AS source, arrived_at, 1 AS is_feed, file_name, line_no
    FROM classified WHERE valid
    UNION ALL
    SELECT stn_id, rec_date, element, value, 'readings', NULL, 0, NULL, NULL FROM first_value
)
SELECT stn_id, rec_date, element, value, source, arrived_at FROM candidates
QUALIFY row_number() OVER (PARTITION BY stn_id, rec_date, element
                           ORDER BY is_feed DESC, arrived_at DESC, file_name DESC, line_no DESC) = 1
"""

FEED_LATENESS_DAILY_SQL = f"""
WITH {FEED_LINES_CTE},
lagged AS (SELECT *, arrival_day - CAST(strptime(rec_date, '%Y%m%d') AS DATE) AS lag FROM classified WHERE valid)
SELECT c.arrival_day, count(*) AS lines, count(*) FILTER (WHERE NOT c.valid) AS invalid,
       (SELECT count(*) FROM lagged l WHERE l.arrival_day = c.arrival_day AND l.lag > 7) AS late,
       CAST((SELECT max(lag) FROM lagged l WHERE l.arrival_day = c.arrival_day) AS INTEGER) AS max_lag_days
FROM classified c GROUP BY c.arrival_day
"""


# ---------------------------------------------------------------- reports over merged readings

MERGED_DAYS_CTE = f"""
touched AS (
    SELECT DISTINCT m.place, c.rec_date
    FROM classified c JOIN (SELECT DISTINCT place, stn_id FROM matches) m ON c.stn_id = m.stn_id
    WHERE c.valid
),
merged AS (
    SELECT stn_id, rec_date, element, value FROM (
        SELECT stn_id, rec_date, element, value, 1 AS is_feed, arrived_at, file_name, line_no
        FROM classified WHERE valid
        UNION ALL
        SELECT stn_id, rec_date, element, value, 0, NULL, NULL, NULL FROM first_value
    )
    QUALIFY row_number() OVER (PARTITION BY stn_id, rec_date, element
                               ORDER BY is_feed DESC, arrived_at DESC, file_name DESC, line_no DESC) = 1
),
merged_first AS (
    SELECT m.place, g.rec_date, g.element, g.value
    FROM merged g JOIN (SELECT DISTINCT place, stn_id FROM matches) m ON g.stn_id = m.stn_id
    WHERE g.element IN {ELEMENTS}
    QUALIFY row_number() OVER (PARTITION BY m.place, g.rec_date, g.element ORDER BY g.stn_id) = 1
),
merged_days AS (
    SELECT place, rec_date,
           max(CASE WHEN element = 'TAVG' THEN nullif(value, -999) END) AS tavg,
           max(CASE WHEN element = 'TMAX' THEN nullif(value, -999) END) AS tmax,
           max(CASE WHEN element = 'TMIN' THEN nullif(value, -999) END) AS tmin,
           max(CASE WHEN element = 'PRCP' THEN nullif(value, -999) END) AS prcp,
           max(CASE WHEN element = 'SNOW' THEN nullif(value, -999) END) AS snow,
           max(CASE WHEN element = 'SNWD' THEN nullif(value, -999) END) AS snwd
    FROM merged_first GROUP BY place, rec_date
)"""

REFRESH_REPORTS_ON_LATE_READINGS_SQL = f"""
WITH {PLACE_DAYS_CTE},
{FIRST_READING_CTE},
{FEED_LINES_CTE},
{MERGED_DAYS_CTE},
refreshed_days AS (
    SELECT p.* FROM place_days p
    WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.place = p.place AND t.rec_date = p.rec_date)
    UNION ALL
    SELECT d.* FROM merged_days d JOIN touched t USING (place, rec_date)
),
{report_measures_cte(REQUEST_GRID, values="refreshed_days")}
SELECT request_id, {REPORT_SELECT} FROM measured WHERE ok
"""

REPORT_RUN_COMPARISON_SQL = f"""
WITH {PLACE_DAYS_CTE},
{FIRST_READING_CTE},
{FEED_LINES_CTE},
{MERGED_DAYS_CTE},
run_days AS (
    SELECT 'a' AS run, * FROM place_days UNION ALL SELECT 'b' AS run, * FROM merged_days
),
{report_measures_cte("SELECT r.run, p.place, DATE '3020-09-20' AS report_date FROM places p, (VALUES ('a'), ('b')) r(run)",
                     values="run_days", by_run=True)},
lines AS (
    SELECT run, place,
           replace(replace(coalesce(place, '') || '|' || {two_decimals_sql('latitude')} || ',' || {two_decimals_sql('longitude')}
                   || ',' || {two_decimals_sql('elevation', 'mts')} || '|T.A.' || report_time || '|' || condition || '|'
                   || {two_decimals_sql('temperature', 'Celsius')} || '|' || {two_decimals_sql('pressure_pa', 'hPa')} || '|'
                   || {two_decimals_sql('humidity', 'Percent')}, '[', ''), ']', '') AS line
    FROM measured WHERE ok
),
a AS (SELECT place, line FROM lines WHERE run = 'a'),
b AS (SELECT place, line FROM lines WHERE run = 'b')
SELECT coalesce(a.place, b.place) AS place,
       CASE WHEN a.line IS NULL THEN 'added' WHEN b.line IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.line AS line_a, b.line AS line_b
FROM a FULL OUTER JOIN b ON a.place = b.place
WHERE a.line IS DISTINCT FROM b.line
"""

REPORT_GRID_SQL = f"""
WITH {SCAN_PLACES_CTE},
dates AS (
    SELECT DISTINCT {yyyymmdd('report_date')} AS report_date FROM report_requests
    WHERE {yyyymmdd('report_date')} IS NOT NULL
)
SELECT p.place, d.report_date FROM places p CROSS JOIN dates d
"""

REPORT_RECORDS_SQL = f"""
WITH {FORMATTED_CTE}
SELECT place,
       struct_pack(latitude := latitude_text, longitude := longitude_text, elevation := elevation_text) AS location,
       era_time AS date, condition, temperature_text AS temperature, pressure_text AS pressure,
       humidity_text AS humidity
FROM formatted
"""

WRITE_REPORT_SQL = f"SELECT line AS value FROM ({REPORT_LINES_SQL})"

STATION_DAY_ANOMALIES_SQL = f"""
WITH {FIRST_READING_CTE},
wide AS ({STATION_DAY_WIDE_SQL}),
days AS (
    SELECT stn_id, rec_date, CAST(substr(rec_date, 5, 2) AS INTEGER) AS month,
           coalesce(tavg, tmax, tmin) AS temperature_raw,
           CASE WHEN tavg IS NOT NULL THEN 'TAVG' WHEN tmax IS NOT NULL THEN 'TMAX' ELSE 'TMIN' END AS temp_source
    FROM wide
    WHERE substr(rec_date, 1, 4) = '2015' AND {yyyymmdd('rec_date')} IS NOT NULL
      AND coalesce(tavg, tmax, tmin) IS NOT NULL
),
middle AS (
    SELECT stn_id, month, median(temperature_raw) AS median_temperature FROM days GROUP BY stn_id, month
),
stats AS (
    SELECT stn_id, month, any_value(median_temperature) AS median_temperature,
           greatest(median(abs(temperature_raw - median_temperature)) * 1.4826, 10.0) AS deviation
    FROM days JOIN middle USING (stn_id, month) GROUP BY stn_id, month
)
SELECT stn_id, rec_date, temperature_raw, temp_source, median_temperature, deviation,
       (temperature_raw - median_temperature) / deviation AS score
FROM days JOIN stats USING (stn_id, month)
WHERE abs((temperature_raw - median_temperature) / deviation) > 5 OR temperature_raw < -900 OR temperature_raw > 600
"""

FEED_CORRECTIONS_SQL = f"""
WITH {FIRST_READING_CTE},
{FEED_LINES_CTE},
winners AS (
    SELECT stn_id, rec_date, element, value, arrived_at, file_name, line_no FROM classified WHERE valid
    QUALIFY row_number() OVER (PARTITION BY stn_id, rec_date, element
                               ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT w.stn_id, w.rec_date, w.element, f.value AS first_value, w.value AS merged_value,
       w.file_name, w.line_no, w.arrived_at
FROM winners w JOIN first_value f USING (stn_id, rec_date, element)
WHERE w.value <> f.value
"""

REPORT_DRIFT_BY_MONTH_SQL = f"""
WITH {PLACE_DAYS_CTE},
{report_measures_cte(WINDOW_GRID)}
SELECT place, strftime(report_date, '%Y-%m') AS month, count(*) AS days, avg(temperature) AS mean_flat,
       avg(CASE WHEN abs(temperature_raw) > 50 THEN temperature_raw / 10 ELSE temperature_raw END
           + 5e0 * elapsed_months / 36) AS mean_progressive,
       avg(CASE WHEN abs(temperature_raw) > 50 THEN temperature_raw / 10 ELSE temperature_raw END
           + 5e0 * elapsed_months / 36) - avg(temperature) AS difference
FROM measured GROUP BY place, strftime(report_date, '%Y-%m')
"""
