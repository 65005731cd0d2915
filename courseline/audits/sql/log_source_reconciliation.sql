-- uses: class_log_history
SELECT class_id, finished_at,
       count(*) FILTER (side = 'both') AS matching_rows,
       count(*) FILTER (side = 'rebuilt') AS missing_rows,
       count(*) FILTER (side = 'stored') AS stored_only_rows
FROM (SELECT *, 'both' AS side FROM (FROM class_logs INTERSECT FROM class_log_history)
      UNION ALL SELECT *, 'rebuilt' FROM (FROM class_log_history EXCEPT FROM class_logs)
      UNION ALL SELECT *, 'stored' FROM (FROM class_logs EXCEPT FROM class_log_history))
GROUP BY ALL
