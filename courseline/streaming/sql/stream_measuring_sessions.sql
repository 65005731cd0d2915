WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY client_id ORDER BY created_at)
                               + INTERVAL 10 MINUTES AS after_pause
    FROM client_entries
    WHERE client_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY client_id ORDER BY created_at) AS n
    FROM paused
)
SELECT client_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS entry_count, count(*) FILTER (key = 'weight') AS weight_count,
       count(measurement_id) AS linked_count
FROM numbered
GROUP BY client_id, n
