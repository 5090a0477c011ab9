-- The check-in form for 2026-03-31, prefilled per athlete.
WITH day AS (SELECT * FROM checkin_store WHERE date = DATE '2026-03-31'),
j AS (
    SELECT a.athlete_id, d.athlete_id IS NOT NULL AS has_checkin, d.sleep_quality, d.energy, d.freshness, d.mood, d.motivation,
           coalesce(CASE WHEN isnan(d.sleep_hours) THEN NULL ELSE d.sleep_hours END, 7.5) AS h, d.note
    FROM athletes a LEFT JOIN day d ON d.athlete_id = a.athlete_id
),
snapped AS (
    SELECT *, least(greatest(3.0 + 0.25 * ceil((h - 3.0) / 0.25 - 0.5), 3.0), 12.0) AS sh FROM j
)
SELECT athlete_id, has_checkin,
       CAST(least(greatest(coalesce(sleep_quality, 3), 1), 5) AS INTEGER) AS sleep_quality,
       CAST(least(greatest(coalesce(energy, 3), 1), 5) AS INTEGER) AS energy,
       CAST(least(greatest(coalesce(freshness, 3), 1), 5) AS INTEGER) AS freshness,
       CAST(least(greatest(coalesce(mood, 3), 1), 5) AS INTEGER) AS mood,
       CAST(least(greatest(coalesce(motivation, 3), 1), 5) AS INTEGER) AS motivation,
       sh AS sleep_hours,
       printf('%dh%02d', CAST(floor(round_even(sh * 60, 0) / 60) AS BIGINT), CAST(round_even(sh * 60, 0) % 60 AS BIGINT)) AS sleep_text,
       coalesce(note, '') AS note
FROM snapped
