SELECT id AS class_id, program_id, user_id, started_at, finished_at
FROM classes
WHERE kind IN (0, 2) AND aasm_state = 'finished' AND finished_at IS NOT NULL
