-- Acute and chronic load and their ratio per calendar day.
WITH RECURSIVE
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY uploaded_at DESC) AS rn
    FROM activities
),
acts AS (
    SELECT athlete_id, date,
           CASE WHEN isnan(relative_effort) THEN NULL ELSE relative_effort END AS eff
    FROM ranked WHERE rn = 1 AND date IS NOT NULL
),
daily AS (
    SELECT athlete_id, date, coalesce(sum(eff), 0)::DOUBLE AS load FROM acts GROUP BY athlete_id, date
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
SELECT athlete_id, date, acute_load, chronic_load, acwr FROM load_series
