-- The stored check-ins with the store's schema.
SELECT athlete_id, date, sleep_quality, energy, freshness, mood, motivation, sleep_hours, note, created_at FROM checkin_store
