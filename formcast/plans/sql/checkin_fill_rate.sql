-- Check-in regularity and complete answers per athlete.
SELECT athlete_id, min(date) AS first_date, max(date) AS last_date, datediff('day', min(date), max(date)) + 1 AS span_days,
       count(*) AS n_checkins, count(*) / (datediff('day', min(date), max(date)) + 1) AS fill_rate,
       count(*) FILTER (WHERE sleep_quality IS NOT NULL AND energy IS NOT NULL AND freshness IS NOT NULL AND mood IS NOT NULL
                        AND motivation IS NOT NULL AND sleep_hours IS NOT NULL AND NOT isnan(sleep_hours)) AS n_complete
FROM checkin_store GROUP BY athlete_id
