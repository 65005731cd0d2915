WITH series AS (
    SELECT program_id, class_id, client_id, key,
           bool_or(which_day = 0) AS has_baseline,
           bool_and(date > started_at) FILTER (which_day = 0) AS is_late
    FROM class_logs
    WHERE key != 'so_score'
    GROUP BY ALL
    HAVING bool_or(which_day > 0)
)
SELECT program_id, key, count(*) AS series_count, count(*) FILTER (has_baseline) AS baseline_count,
       count(*) FILTER (is_late) AS late_baseline_count, avg(has_baseline::INT) AS baseline_share
FROM series
GROUP BY ALL
