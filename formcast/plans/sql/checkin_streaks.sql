-- Longest and current runs of consecutive check-in days per athlete.
WITH runs AS (
    SELECT athlete_id, min(date) AS start, max(date) AS "end", count(*) AS days
    FROM (SELECT athlete_id, date, date - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY date) AS INTEGER) AS grp
          FROM checkin_store)
    GROUP BY athlete_id, grp
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY days DESC, start ASC) AS by_length,
              row_number() OVER (PARTITION BY athlete_id ORDER BY "end" DESC) AS by_end
    FROM runs
)
SELECT l.athlete_id, l.days AS longest_streak, l.start AS longest_start, c.days AS current_streak,
       c.start AS current_start, c."end" AS last_date
FROM ranked l JOIN ranked c ON c.athlete_id = l.athlete_id AND c.by_end = 1
WHERE l.by_length = 1
