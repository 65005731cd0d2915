-- uses: enrolment_windows, usable_readings
SELECT class_id, started_at, r.*
FROM enrolment_windows JOIN usable_readings r USING (client_id)
WHERE date >= started_at AND date < course_end
