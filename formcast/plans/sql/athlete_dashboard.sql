-- Headline per athlete: readiness trend and last-day load state.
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
),
rows_ AS (
    SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation,
           CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours, note, created_at,
           CAST(sleep_quality AS DOUBLE) AS x_sleep_quality,
           CAST(energy AS DOUBLE) AS x_energy,
           CAST(freshness AS DOUBLE) AS x_freshness,
           CAST(mood AS DOUBLE) AS x_mood,
           CAST(motivation AS DOUBLE) AS x_motivation,
           CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS x_sleep_hours
    FROM checkin_store
),
z AS (
    SELECT *,
           CASE WHEN count(x_sleep_quality) OVER w < 7 THEN NULL WHEN max(x_sleep_quality) OVER w = min(x_sleep_quality) OVER w THEN 0.0 ELSE (x_sleep_quality - avg(x_sleep_quality) OVER w) / stddev_samp(x_sleep_quality) OVER w END AS z_sleep_quality,
           CASE WHEN count(x_energy) OVER w < 7 THEN NULL WHEN max(x_energy) OVER w = min(x_energy) OVER w THEN 0.0 ELSE (x_energy - avg(x_energy) OVER w) / stddev_samp(x_energy) OVER w END AS z_energy,
           CASE WHEN count(x_freshness) OVER w < 7 THEN NULL WHEN max(x_freshness) OVER w = min(x_freshness) OVER w THEN 0.0 ELSE (x_freshness - avg(x_freshness) OVER w) / stddev_samp(x_freshness) OVER w END AS z_freshness,
           CASE WHEN count(x_mood) OVER w < 7 THEN NULL WHEN max(x_mood) OVER w = min(x_mood) OVER w THEN 0.0 ELSE (x_mood - avg(x_mood) OVER w) / stddev_samp(x_mood) OVER w END AS z_mood,
           CASE WHEN count(x_motivation) OVER w < 7 THEN NULL WHEN max(x_motivation) OVER w = min(x_motivation) OVER w THEN 0.0 ELSE (x_motivation - avg(x_motivation) OVER w) / stddev_samp(x_motivation) OVER w END AS z_motivation,
           CASE WHEN count(x_sleep_hours) OVER w < 7 THEN NULL WHEN max(x_sleep_hours) OVER w = min(x_sleep_hours) OVER w THEN 0.0 ELSE (x_sleep_hours - avg(x_sleep_hours) OVER w) / stddev_samp(x_sleep_hours) OVER w END AS z_sleep_hours
    FROM rows_
    WINDOW w AS (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
comp AS (
    SELECT *,
           CASE WHEN z_sleep_quality IS NULL THEN 0 ELSE 1 END + CASE WHEN z_energy IS NULL THEN 0 ELSE 1 END + CASE WHEN z_freshness IS NULL THEN 0 ELSE 1 END + CASE WHEN z_mood IS NULL THEN 0 ELSE 1 END + CASE WHEN z_motivation IS NULL THEN 0 ELSE 1 END + CASE WHEN z_sleep_hours IS NULL THEN 0 ELSE 1 END AS n_z,
           (coalesce(z_sleep_quality * CAST(1.0 AS DOUBLE), 0) + coalesce(z_energy * CAST(1.2 AS DOUBLE), 0) + coalesce(z_freshness * CAST(1.0 AS DOUBLE), 0) + coalesce(z_mood * CAST(0.8 AS DOUBLE), 0) + coalesce(z_motivation * CAST(0.8 AS DOUBLE), 0) + coalesce(z_sleep_hours * CAST(1.0 AS DOUBLE), 0)) / nullif(CASE WHEN z_sleep_quality IS NULL THEN 0.0 ELSE CAST(1.0 AS DOUBLE) END + CASE WHEN z_energy IS NULL THEN 0.0 ELSE CAST(1.2 AS DOUBLE) END + CASE WHEN z_freshness IS NULL THEN 0.0 ELSE CAST(1.0 AS DOUBLE) END + CASE WHEN z_mood IS NULL THEN 0.0 ELSE CAST(0.8 AS DOUBLE) END + CASE WHEN z_motivation IS NULL THEN 0.0 ELSE CAST(0.8 AS DOUBLE) END + CASE WHEN z_sleep_hours IS NULL THEN 0.0 ELSE CAST(1.0 AS DOUBLE) END, 0) AS composite_z,
           (coalesce(((x_sleep_quality - 1) / 4) * CAST(1.0 AS DOUBLE), 0) + coalesce(((x_energy - 1) / 4) * CAST(1.2 AS DOUBLE), 0) + coalesce(((x_freshness - 1) / 4) * CAST(1.0 AS DOUBLE), 0) + coalesce(((x_mood - 1) / 4) * CAST(0.8 AS DOUBLE), 0) + coalesce(((x_motivation - 1) / 4) * CAST(0.8 AS DOUBLE), 0) + coalesce((CASE WHEN x_sleep_hours IS NULL THEN NULL ELSE least(greatest((x_sleep_hours - 5.0) / 3.5, 0.0), 1.0) END) * CAST(1.0 AS DOUBLE), 0)) / nullif(CASE WHEN x_sleep_quality IS NULL THEN 0.0 ELSE CAST(1.0 AS DOUBLE) END + CASE WHEN x_energy IS NULL THEN 0.0 ELSE CAST(1.2 AS DOUBLE) END + CASE WHEN x_freshness IS NULL THEN 0.0 ELSE CAST(1.0 AS DOUBLE) END + CASE WHEN x_mood IS NULL THEN 0.0 ELSE CAST(0.8 AS DOUBLE) END + CASE WHEN x_motivation IS NULL THEN 0.0 ELSE CAST(0.8 AS DOUBLE) END + CASE WHEN x_sleep_hours IS NULL THEN 0.0 ELSE CAST(1.0 AS DOUBLE) END, 0) * 100 AS cold_start_score
    FROM z
),
raw AS (
    SELECT *, CASE WHEN n_z >= 3 THEN 50 + 15 * composite_z ELSE cold_start_score END AS raw_score
    FROM comp
),
scored AS (
    SELECT *,
           CASE WHEN raw_score IS NULL THEN NULL ELSE least(greatest(raw_score, 0.0), 100.0) END AS clipped,
           n_z < 3 AS baseline_building
    FROM raw
),
final AS (
    SELECT *,
           CAST(printf('%.1f', clipped) AS DOUBLE) AS readiness,
           CASE WHEN clipped IS NULL THEN 'unknown' WHEN clipped >= 60 THEN 'fresh' WHEN clipped >= 40 THEN 'normal' WHEN clipped >= 28 THEN 'caution' ELSE 'fatigue' END AS status
    FROM scored
),
with_load AS (
    SELECT f.*, l.acwr AS acwr, f.readiness AS readiness_base, f.status AS base_status,
           CASE WHEN f.readiness IS NULL THEN NULL
                ELSE least(greatest(CASE WHEN l.acwr > 1.5 THEN f.readiness - 15
                                         WHEN l.acwr >= 0.8 AND l.acwr <= 1.3 THEN f.readiness + 3
                                         ELSE f.readiness END, 0.0), 100.0) END AS adjusted
    FROM final f LEFT JOIN load_series l ON l.athlete_id = f.athlete_id AND l.date = f.date
),
adjusted AS (
    SELECT * EXCLUDE (readiness, status, adjusted),
           CAST(printf('%.1f', adjusted) AS DOUBLE) AS readiness
    FROM with_load
),
sw AS (
    SELECT *, CASE WHEN readiness IS NULL THEN 'unknown' WHEN readiness >= 60 THEN 'fresh' WHEN readiness >= 40 THEN 'normal' WHEN readiness >= 28 THEN 'caution' ELSE 'fatigue' END AS status
    FROM adjusted
),
trend AS (
    SELECT athlete_id, date, readiness,
           readiness - lag(readiness) OVER (PARTITION BY athlete_id ORDER BY date) AS change,
           avg(readiness) OVER (PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
           count(*) OVER (PARTITION BY athlete_id) AS n_rows,
           row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC) AS rn
    FROM sw
),
lastload AS (
    SELECT athlete_id, ctl, atl, tsb, acwr FROM load_series QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC) = 1
)
SELECT coalesce(t.athlete_id, l.athlete_id) AS athlete_id, t.date AS latest_date,
       CASE WHEN t.n_rows >= 2 THEN t.readiness END AS latest_readiness,
       CASE WHEN t.n_rows >= 2 THEN t.change END AS change,
       CASE WHEN t.n_rows >= 2 THEN t.mean_7 END AS mean_7,
       coalesce(t.n_rows, 0) AS n_checkins, l.ctl, l.atl, l.tsb, l.acwr
FROM (SELECT * FROM trend WHERE rn = 1) t FULL OUTER JOIN lastload l ON l.athlete_id = t.athlete_id
