-- Daily effort sums and activity counts per athlete-day.
WITH
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY uploaded_at DESC) AS rn
    FROM activities
),
acts AS (
    SELECT athlete_id, date,
           CASE WHEN isnan(relative_effort) THEN NULL ELSE relative_effort END AS eff
    FROM ranked WHERE rn = 1 AND date IS NOT NULL
)
SELECT athlete_id, date, coalesce(sum(eff), 0)::DOUBLE AS load, count(*) AS n_activities FROM acts GROUP BY athlete_id, date
