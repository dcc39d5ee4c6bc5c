"""Reference SQL (DuckDB dialect) for the reading, matching and quality operators."""

from __future__ import annotations

from farcast.sources.sql import SCAN_PLACES_CTE, SCAN_STATIONS_CTE, reading_value

ELEMENTS = "('TAVG', 'TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD')"

FIRST_READING_CTE = f"""
valued AS (
    SELECT stn_id, rec_date, element, seq, {reading_value('value')} AS v
    FROM readings WHERE element IS NOT NULL
),
first_reading AS (
    SELECT stn_id, rec_date, element,
           min(seq) FILTER (WHERE v IS NOT NULL) AS seq,
           count(*) AS n_rows
    FROM valued GROUP BY stn_id, rec_date, element
    HAVING count(v) > 0
),
first_value AS (
    SELECT f.stn_id, f.rec_date, f.element, f.seq, v.v AS value, f.n_rows
    FROM first_reading f JOIN valued v USING (stn_id, rec_date, element, seq)
)"""

FIRST_READING_SQL = f"""
WITH {FIRST_READING_CTE}
SELECT stn_id, rec_date, element, seq, value, value = -999 AS missing, n_rows FROM first_value
"""

STATION_DAY_WIDE_SQL = f"""
WITH {FIRST_READING_CTE}
SELECT stn_id, rec_date,
       max(CASE WHEN element = 'TAVG' THEN nullif(value, -999) END) AS tavg,
       max(CASE WHEN element = 'TMAX' THEN nullif(value, -999) END) AS tmax,
       max(CASE WHEN element = 'TMIN' THEN nullif(value, -999) END) AS tmin,
       max(CASE WHEN element = 'PRCP' THEN nullif(value, -999) END) AS prcp,
       max(CASE WHEN element = 'SNOW' THEN nullif(value, -999) END) AS snow,
       max(CASE WHEN element = 'SNWD' THEN nullif(value, -999) END) AS snwd
FROM first_value WHERE element IN {ELEMENTS}
GROUP BY stn_id, rec_date
"""

MATCHES_CTE = f"""
{SCAN_PLACES_CTE},
{SCAN_STATIONS_CTE},
matches AS (
    SELECT DISTINCT p.place, p.name, s.stn_id
    FROM places p JOIN scan_stations s ON p.name = s.name
)"""

PLACE_STATIONS_SQL = f"WITH {MATCHES_CTE} SELECT place, name, stn_id FROM matches"


def place_pivot_cte(day_key: str = "20150920") -> str:
    """Per place, the lowest-seq usable reading of each element on one day, -999 as null."""
    return f"""
{MATCHES_CTE},
day_obs AS (
    SELECT m.place, r.seq, r.element, {reading_value('r.value')} AS v
    FROM readings r JOIN (SELECT DISTINCT place, stn_id FROM matches) m ON r.stn_id = m.stn_id
    WHERE r.rec_date = '{day_key}' AND r.element IN {ELEMENTS}
),
day_first AS (
    SELECT place, element, v FROM day_obs WHERE v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY place, element ORDER BY seq) = 1
),
place_values AS (
    SELECT place,
           max(CASE WHEN element = 'TAVG' THEN nullif(v, -999) END) AS tavg,
           max(CASE WHEN element = 'TMAX' THEN nullif(v, -999) END) AS tmax,
           max(CASE WHEN element = 'TMIN' THEN nullif(v, -999) END) AS tmin,
           max(CASE WHEN element = 'PRCP' THEN nullif(v, -999) END) AS prcp,
           max(CASE WHEN element = 'SNOW' THEN nullif(v, -999) END) AS snow,
           max(CASE WHEN element = 'SNWD' THEN nullif(v, -999) END) AS snwd
    FROM day_first GROUP BY place
)"""


PIVOT_ELEMENTS_SQL = f"WITH {place_pivot_cte()} SELECT * FROM place_values"

KEEP_UNOBSERVED_PLACES_SQL = f"""
WITH {place_pivot_cte()}
SELECT p.place, v.tavg, v.tmax, v.tmin, v.prcp, v.snow, v.snwd
FROM places p LEFT JOIN place_values v ON p.place = v.place
"""

PLACE_OBSERVATIONS_SQL = f"""
WITH {MATCHES_CTE}
SELECT m.place, r.seq, r.stn_id, r.element, r.value
FROM readings r JOIN (SELECT DISTINCT place, stn_id FROM matches) m ON r.stn_id = m.stn_id
WHERE r.rec_date = '20150920'
"""

UNMATCHED_PLACES_SQL = f"""
WITH {MATCHES_CTE},
loose AS (SELECT DISTINCT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS k FROM scan_stations)
SELECT p.place, p.name,
       EXISTS (SELECT 1 FROM loose WHERE loose.k = lower(regexp_replace(p.name, '^\\s+|\\s+$', '', 'g'))) AS near_name
FROM places p
WHERE p.place NOT IN (SELECT place FROM matches)
"""

CATALOG_CONFLICTS_SQL = f"""
WITH {SCAN_STATIONS_CTE}
SELECT 'id' AS kind, stn_id AS key_value, count(DISTINCT name) AS n, count(*) AS lines
FROM scan_stations GROUP BY stn_id HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT 'name', name, count(DISTINCT stn_id), count(*)
FROM scan_stations WHERE name <> '' GROUP BY name HAVING count(DISTINCT stn_id) >= 2
"""

PLACE_DUPLICATES_SQL = f"""
WITH {SCAN_PLACES_CTE}
SELECT place, count(*) AS n_lines, min(line_no) AS first_line_no,
       count(DISTINCT (coalesce(name, '<null>') || '|' || coalesce(CAST(latitude AS VARCHAR), '<null>') || '|'
                       || coalesce(CAST(longitude AS VARCHAR), '<null>') || '|' || coalesce(CAST(elevation AS VARCHAR), '<null>'))) > 1
           AS differing
FROM scan_places WHERE place IS NOT NULL
GROUP BY place HAVING count(*) >= 2
"""

READING_CONFLICTS_SQL = f"""
WITH {FIRST_READING_CTE},
keys AS (
    SELECT stn_id, rec_date, element, count(*) AS n_rows, count(DISTINCT v) AS n_values,
           min(v) AS min_value, max(v) AS max_value
    FROM valued GROUP BY stn_id, rec_date, element HAVING count(DISTINCT v) >= 2
)
SELECT k.*, f.value AS chosen_value
FROM keys k LEFT JOIN first_value f USING (stn_id, rec_date, element)
"""

ATTACH_LOCATION_SQL = f"""
WITH {SCAN_PLACES_CTE}
SELECT r.request_id, r.place, p.place IS NOT NULL AS found, p.latitude, p.longitude, p.elevation
FROM report_requests r LEFT JOIN places p ON r.place = p.place
WHERE r.place IS NOT NULL
"""
