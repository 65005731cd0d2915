-- uses: due_classes
SELECT strftime(finished_at, '%Y%m%d') AS run_date,
       row_number() OVER (PARTITION BY finished_at ORDER BY class_id)::INT AS run_order,
       class_id, program_id, user_id, started_at
FROM due_classes
