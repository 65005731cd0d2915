-- uses: measurement_fields
SELECT DISTINCT program_id, class_id, started_at, finished_at, key, f.client_id,
       weekofyear(date)::INT AS week, (date - started_at + 1)::INT AS which_day,
       date, value, source, measurement_id AS by_measurements, user_id
FROM backfill_requests
JOIN measurement_fields f USING (measurement_id)
JOIN classes c ON c.id = class_id
JOIN class_orders o ON o.group_class_id = class_id AND o.client_id = f.client_id
WHERE length(key) <= 64 AND length(value) <= 32 AND date IS NOT NULL
  AND program_id IS NOT NULL AND user_id IS NOT NULL
  AND started_at IS NOT NULL AND finished_at IS NOT NULL
