-- Each answer z-scored against the athlete's previous 28 check-ins.
WITH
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
)
SELECT athlete_id, date, z_sleep_quality, z_energy, z_freshness, z_mood, z_motivation, z_sleep_hours FROM final
