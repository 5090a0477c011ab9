-- Runs of skipped days between consecutive check-ins.
SELECT athlete_id, date + 1 AS gap_start, next_date - 1 AS gap_end, datediff('day', date, next_date) - 1 AS n_days
FROM (SELECT athlete_id, date, lead(date) OVER (PARTITION BY athlete_id ORDER BY date) AS next_date FROM checkin_store)
WHERE datediff('day', date, next_date) > 1
