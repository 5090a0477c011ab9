-- Share of each starting month's athletes who check in, for every week that is over by 2026-03-31.
WITH days AS (SELECT athlete_id, date FROM checkin_store WHERE date <= DATE '2026-03-31'),
starts AS (SELECT athlete_id, min(date) AS start FROM days GROUP BY athlete_id),
weeks AS (
    SELECT athlete_id, start, CAST(k AS INTEGER) AS week
    FROM starts, LATERAL (SELECT unnest(range(0, 2000)) AS k)
    WHERE start + CAST(7 * k + 6 AS INTEGER) <= DATE '2026-03-31'
),
marked AS (
    SELECT w.start, w.week, count(d.date) > 0 AS active
    FROM weeks w LEFT JOIN days d ON d.athlete_id = w.athlete_id AND d.date BETWEEN w.start + 7 * w.week AND w.start + 7 * w.week + 6
    GROUP BY w.athlete_id, w.start, w.week
)
SELECT CAST(date_trunc('month', start) AS DATE) AS cohort, week, count(*) AS n_athletes,
       count(*) FILTER (WHERE active) AS n_active, count(*) FILTER (WHERE active) / count(*) AS share
FROM marked GROUP BY ALL
