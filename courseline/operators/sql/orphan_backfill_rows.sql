-- uses: due_classes, orphan_measurements, measurement_fields
SELECT program_id, class_id, started_at, finished_at, key, client_id,
       weekofyear(date)::INT AS week, (date - started_at + 1)::INT AS which_day,
       date, value, source, measurement_id AS by_measurements, user_id
FROM orphan_measurements
JOIN measurement_fields USING (measurement_id, client_id, date)
JOIN due_classes USING (class_id)
