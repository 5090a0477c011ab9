-- Training-load series from the activities parsed out of CSV exports.
WITH RECURSIVE
lines AS (
    SELECT export_id, athlete_id, line_no, regexp_replace(line, '\r$', '') AS text FROM activity_exports
),
headers AS (
    SELECT export_id, string_split(text, ',') AS header FROM lines WHERE line_no = 1
),
body AS (
    SELECT l.export_id, l.athlete_id, l.line_no, h.header, string_split(l.text, ',') AS fields
    FROM lines l LEFT JOIN headers h ON h.export_id = l.export_id
    WHERE l.line_no > 1 AND trim(l.text) <> ''
),
cells AS (
    SELECT *,
           coalesce(list_contains(header, 'date') AND list_contains(header, 'sport_type')
                    AND list_contains(header, 'moving_time_s') AND list_contains(header, 'distance_m')
                    AND list_contains(header, 'relative_effort'), false) AS header_ok,
           fields[list_position(header, 'date')] AS c_date,
           fields[list_position(header, 'sport_type')] AS c_sport,
           fields[list_position(header, 'moving_time_s')] AS c_time,
           fields[list_position(header, 'distance_m')] AS c_dist,
           fields[list_position(header, 'relative_effort')] AS c_effort
    FROM body
),
checked AS (
    SELECT *,
           c_date IN ('', 'NaN') OR (regexp_full_match(substr(c_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     AND try_strptime(substr(c_date, 1, 10), '%Y-%m-%d') IS NOT NULL) AS date_ok,
           (c_time IN ('', 'NaN') OR (regexp_full_match(c_time, '[+-]?[0-9]+') AND TRY_CAST(c_time AS BIGINT) IS NOT NULL))
           AND (c_dist IN ('', 'NaN') OR (regexp_full_match(c_dist, '[+-]?[0-9]+') AND TRY_CAST(c_dist AS BIGINT) IS NOT NULL))
           AND (c_effort IN ('', 'NaN') OR regexp_full_match(c_effort, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS number_ok
    FROM cells
),
parsed AS (
    SELECT export_id, CAST(line_no AS INTEGER) AS line_no, athlete_id,
       CASE WHEN c_date IN ('', 'NaN') THEN NULL ELSE CAST(strptime(substr(c_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
       CASE WHEN c_sport = '' THEN NULL ELSE c_sport END AS sport_type,
       CASE WHEN c_time IN ('', 'NaN') THEN NULL ELSE CAST(c_time AS BIGINT) END AS moving_time_s,
       CASE WHEN c_dist IN ('', 'NaN') THEN NULL ELSE CAST(c_dist AS BIGINT) END AS distance_m,
       CASE WHEN c_effort IN ('', 'NaN') THEN NULL ELSE CAST(c_effort AS DOUBLE) END AS relative_effort
FROM checked
WHERE header_ok AND len(fields) = len(header) AND date_ok AND number_ok
),
daily AS (
    SELECT athlete_id, date, coalesce(sum(relative_effort), 0)::DOUBLE AS load FROM parsed WHERE date IS NOT NULL GROUP BY athlete_id, date
),
bounds AS (
    SELECT athlete_id, min(date) AS d0, max(date) AS d1 FROM daily GROUP BY athlete_id
),
cal AS (
    SELECT athlete_id, CAST(unnest(generate_series(d0::TIMESTAMP, d1::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date
    FROM bounds
),
series AS (
    SELECT c.athlete_id, c.date, coalesce(d.load, 0.0) AS load,
           row_number() OVER (PARTITION BY c.athlete_id ORDER BY c.date) - 1 AS t
    FROM cal c LEFT JOIN daily d ON d.athlete_id = c.athlete_id AND d.date = c.date
),
ew AS (
    SELECT athlete_id, t, load AS atl, load AS ctl FROM series WHERE t = 0
    UNION ALL
    SELECT s.athlete_id, s.t,
           exp(-1.0 / 7) * e.atl + (1 - exp(-1.0 / 7)) * s.load,
           exp(-1.0 / 42) * e.ctl + (1 - exp(-1.0 / 42)) * s.load
    FROM ew e JOIN series s ON s.athlete_id = e.athlete_id AND s.t = e.t + 1
),
rolled AS (
    SELECT *,
           sum(load) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
           sum(load) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS s28
    FROM series
),
load_series AS (
    SELECT r.athlete_id, r.date, r.t, r.load, e.atl, e.ctl, e.ctl - e.atl AS tsb,
           CASE WHEN abs(e.ctl - e.atl) < 1e-9 THEN 0.0 ELSE e.ctl - e.atl END AS tsb0,
           CASE WHEN r.t >= 6 THEN r.s7 END AS acute_load,
           CASE WHEN r.t >= 27 THEN r.s28 / 4 END AS chronic_load,
           CASE WHEN r.t >= 27 AND r.s28 <> 0 THEN r.s7 / (r.s28 / 4) END AS acwr
    FROM rolled r JOIN ew e ON e.athlete_id = r.athlete_id AND e.t = r.t
)
SELECT athlete_id, date, load, atl, ctl, tsb, acwr FROM load_series
