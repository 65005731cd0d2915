-- uses: enrolment_windows, usable_readings
SELECT program_id, class_id, started_at, finished_at, key, client_id,
       weekofyear(date)::INT AS week, (date - started_at + 1)::INT AS which_day,
       date, value, source, by_measurements, user_id
FROM enrolment_windows JOIN usable_readings USING (client_id)
WHERE date >= started_at AND date < course_end
QUALIFY 1 = row_number() OVER (
    PARTITION BY class_id, client_id, key, date
    ORDER BY created_at DESC NULLS FIRST, updated_at DESC NULLS FIRST,
             by_measurements DESC, source DESC, value DESC)
