SELECT class_id, client_id, if(c.started_at < '2024-01-01', 'train', 'test') AS split,
       (count(DISTINCT which_day) FILTER (which_day BETWEEN 1 AND 14))::INT AS early_days,
       NOT bool_or(which_day >= 43) AS dropped
FROM class_logs JOIN classes c ON id = class_id
WHERE c.finished_at - c.started_at >= 56
GROUP BY ALL
HAVING early_days > 0
