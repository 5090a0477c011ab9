-- Submissions the form could not have produced.
WITH
subs_distinct AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY submitted_at) AS rs FROM checkin_submissions) WHERE rs = 1
)
SELECT seq, athlete_id, date,
       CASE WHEN date IS NULL THEN 'null_date'
            WHEN sleep_quality NOT BETWEEN 1 AND 5 OR energy NOT BETWEEN 1 AND 5 OR freshness NOT BETWEEN 1 AND 5
                 OR mood NOT BETWEEN 1 AND 5 OR motivation NOT BETWEEN 1 AND 5 THEN 'answer_range'
            WHEN isnan(sleep_hours) OR sleep_hours < 3 OR sleep_hours > 12 THEN 'sleep_range' END AS reason
FROM subs_distinct
WHERE date IS NULL
   OR coalesce(sleep_quality NOT BETWEEN 1 AND 5 OR energy NOT BETWEEN 1 AND 5 OR freshness NOT BETWEEN 1 AND 5
               OR mood NOT BETWEEN 1 AND 5 OR motivation NOT BETWEEN 1 AND 5, false)
   OR coalesce(isnan(sleep_hours) OR sleep_hours < 3 OR sleep_hours > 12, false)
