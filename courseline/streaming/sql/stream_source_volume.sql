SELECT coalesce(source, -1) AS source, date_trunc('hour', created_at) AS hour_start,
       count(*) AS entry_count,
       count(*) FILTER (date < created_at::DATE) AS late_count,
       count(*) FILTER (number_value IS NULL AND string_value IS NULL) AS empty_count
FROM (SELECT DISTINCT * FROM client_entries WHERE created_at IS NOT NULL)
GROUP BY 1, 2
