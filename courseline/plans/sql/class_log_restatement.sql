-- uses: class_log_history
WITH stored AS (FROM class_logs UNION FROM recent_logs),
logs AS (
    SELECT 'old' AS side, * FROM stored
    UNION ALL SELECT 'new', * FROM stored WHERE least(date, finished_at) < '2024-07-01'
    UNION ALL SELECT 'new', * FROM class_log_history),
records AS (
    SELECT side, class_id, client_id, key, week,
           max(struct_pack(date, which_day, by_measurements, source, value,
                           user_id, program_id, started_at, finished_at)) AS record
    FROM logs
    GROUP BY ALL)
SELECT class_id::VARCHAR AS class_id, client_id::VARCHAR AS client_id, key, week::VARCHAR AS week,
       CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'revised' END
           AS outcome,
       o.record.date::VARCHAR AS old_date, o.record.value AS old_value,
       n.record.date::VARCHAR AS new_date, n.record.value AS new_value
FROM (FROM records WHERE side = 'old') o
FULL JOIN (FROM records WHERE side = 'new') n USING (class_id, client_id, key, week)
WHERE o.record IS DISTINCT FROM n.record
