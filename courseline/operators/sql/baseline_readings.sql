-- uses: due_enrolments, usable_readings
SELECT program_id, class_id, started_at, finished_at, key, client_id,
       (weekofyear(started_at) - 1)::INT AS week, 0 AS which_day,
       date, value, source, by_measurements, user_id
FROM due_enrolments JOIN usable_readings USING (client_id)
WHERE date - started_at BETWEEN -7 AND 2
QUALIFY 1 = row_number() OVER (
    PARTITION BY class_id, client_id, key
    ORDER BY abs(date - started_at), date, created_at DESC NULLS FIRST,
             updated_at DESC NULLS FIRST, by_measurements DESC, source DESC, value DESC)
