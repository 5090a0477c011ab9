-- Typed activity rows parsed by header name from raw CSV export lines.
WITH lines AS (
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
)
SELECT export_id, CAST(line_no AS INTEGER) AS line_no, athlete_id,
       CASE WHEN c_date IN ('', 'NaN') THEN NULL ELSE CAST(strptime(substr(c_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
       CASE WHEN c_sport IN ('', 'NaN') THEN NULL ELSE c_sport END AS sport_type,
       CASE WHEN c_time IN ('', 'NaN') THEN NULL ELSE CAST(c_time AS BIGINT) END AS moving_time_s,
       CASE WHEN c_dist IN ('', 'NaN') THEN NULL ELSE CAST(c_dist AS BIGINT) END AS distance_m,
       CASE WHEN c_effort IN ('', 'NaN') THEN NULL ELSE CAST(c_effort AS DOUBLE) END AS relative_effort
FROM checked
WHERE header_ok AND len(fields) = len(header) AND date_ok AND number_ok
