-- Mean residual per quarter of each athlete's least-squares line of exertion on log intensity.
WITH latest AS (
    SELECT * FROM activities QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY uploaded_at DESC) = 1
),
sessions AS (
    SELECT a.athlete_id, a.date, CAST(r.rpe AS DOUBLE) AS rpe, ln(a.relative_effort / a.moving_time_s) AS x
    FROM latest a JOIN session_ratings r USING (activity_id)
    WHERE a.date IS NOT NULL AND r.rpe BETWEEN 1 AND 10 AND NOT isnan(a.relative_effort) AND a.relative_effort > 0 AND a.moving_time_s > 0
),
lines AS (
    SELECT athlete_id, avg(x) AS mx, avg(rpe) AS my, max(x) - min(x) > 1e-6 AS varies,
           covar_pop(rpe, x) / nullif(var_pop(x), 0) AS slope
    FROM sessions GROUP BY athlete_id
)
SELECT athlete_id, CAST(date_trunc('quarter', date) AS DATE) AS quarter, count(*) AS n_sessions, avg(rpe) AS mean_rpe,
       CASE WHEN any_value(varies) THEN avg(rpe - my - slope * (x - mx)) END AS drift
FROM sessions JOIN lines USING (athlete_id) GROUP BY ALL
