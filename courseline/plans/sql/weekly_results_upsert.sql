-- uses: weekly_results
SELECT r.*,
       CASE WHEN r.source IN ('8', '9', '13') THEN 'kept'
            WHEN typed.key IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM weekly_results r
LEFT JOIN (SELECT DISTINCT COLUMNS(['class_id', 'client_id', 'key', 'week'])::VARCHAR
           FROM class_logs WHERE source IN (8, 9, 13)) typed USING (class_id, client_id, key, week)
