-- The store rebuilt from the submissions alone.
WITH
subs_distinct AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY submitted_at) AS rs FROM checkin_submissions) WHERE rs = 1
),
accepted AS (SELECT * FROM subs_distinct WHERE date IS NOT NULL),
empty_store AS (SELECT * FROM checkin_store WHERE false),
tagged AS (
    SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation,
           CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours, note, created_at,
           0 AS is_sub, CAST(NULL AS BIGINT) AS seq
    FROM empty_store
    UNION ALL
    SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation,
           CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END, note, submitted_at, 1, seq
    FROM accepted
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, date ORDER BY is_sub DESC, seq DESC) AS rn_last,
              row_number() OVER (PARTITION BY athlete_id, date ORDER BY is_sub ASC, seq ASC) AS rn_first
    FROM tagged
),
merged AS (
    SELECT l.athlete_id, l.date, l.sleep_quality, l.energy, l.freshness, l.mood, l.motivation, l.sleep_hours, l.note,
           f.created_at
    FROM ordered l JOIN ordered f ON f.athlete_id = l.athlete_id AND f.date = l.date AND f.rn_first = 1
    WHERE l.rn_last = 1
)
SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation, sleep_hours, note, created_at FROM merged
