-- Stored rows of athletes without a reset request.
SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation, CASE WHEN isnan(sleep_hours) THEN NULL ELSE sleep_hours END AS sleep_hours, note, created_at
FROM checkin_store WHERE athlete_id NOT IN (SELECT athlete_id FROM reset_requests)
