-- uses: due_enrolments, usable_readings
SELECT class_id, started_at, r.*
FROM due_enrolments JOIN usable_readings r USING (client_id)
WHERE date - started_at BETWEEN -7 AND 2
