-- uses: class_log_history
SELECT class_id, finished_at,
       count(*) AS log_rows,
       count(*) FILTER (key = 'so_score') AS score_rows,
       count(*) FILTER (which_day = 0) AS day_zero_rows,
       count(DISTINCT client_id) AS client_count,
       count(DISTINCT key) AS key_count,
       min(date) AS first_date,
       max(date) AS last_date
FROM (FROM class_logs UNION FROM class_log_history)
GROUP BY ALL
