-- Store keys a batch inserts or updates.
WITH
subs_distinct AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY submitted_at) AS rs FROM checkin_submissions) WHERE rs = 1
),
accepted AS (SELECT * FROM subs_distinct WHERE date IS NOT NULL),
tagged AS (
    SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation,
           CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours, note, created_at,
           0 AS is_sub, CAST(NULL AS BIGINT) AS seq
    FROM checkin_store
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
),
stored AS (
    SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation,
           CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours, note FROM checkin_store
),
keys AS (SELECT DISTINCT athlete_id, date FROM accepted)
SELECT k.athlete_id, k.date, CASE WHEN s.athlete_id IS NULL THEN 'insert' ELSE 'update' END AS kind
FROM keys k JOIN merged m USING (athlete_id, date) LEFT JOIN stored s USING (athlete_id, date)
WHERE s.athlete_id IS NULL
   OR m.sleep_quality IS DISTINCT FROM s.sleep_quality OR m.energy IS DISTINCT FROM s.energy
   OR m.freshness IS DISTINCT FROM s.freshness OR m.mood IS DISTINCT FROM s.mood
   OR m.motivation IS DISTINCT FROM s.motivation OR m.sleep_hours IS DISTINCT FROM s.sleep_hours
   OR m.note IS DISTINCT FROM s.note
