-- Fifteen latest activities per athlete as display rows.
WITH
cur AS (
    SELECT * FROM activities QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY uploaded_at DESC) = 1
),
ranked_a AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date DESC, activity_id DESC) AS rk,
           CAST(round_even(moving_time_s / 60.0, 0) AS BIGINT) AS m
    FROM cur WHERE date IS NOT NULL
)
SELECT athlete_id, CAST(rk AS INTEGER) AS rank, activity_id, strftime(date, '%Y-%m-%d') AS date_text, sport_type,
       CASE WHEN m // 60 <> 0 THEN printf('%dh%02d', m // 60, m % 60) ELSE printf('%d min', m) END AS duration_text,
       CAST(trunc(CASE WHEN isnan(relative_effort) THEN NULL ELSE relative_effort END) AS INTEGER) AS effort
FROM ranked_a WHERE rk <= 15
