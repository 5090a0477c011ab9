-- The current version of each activity.
SELECT activity_id, athlete_id, date, start_time, sport_type, moving_time_s, distance_m, relative_effort, title, device, uploaded_at
FROM activities QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY uploaded_at DESC) = 1
