-- uses: log_numbers
WITH days AS (
    SELECT program_id, class_id, client_id, key, which_day, max(number)::DECIMAL(19, 6) AS number
    FROM log_numbers
    WHERE number IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT program_id, class_id, client_id, key, (d.which_day + 6) // 7 AS course_week,
           arg_max(100 * (d.number - b.number)::DOUBLE / b.number, d.which_day) AS change
    FROM days b JOIN days d USING (program_id, class_id, client_id, key)
    WHERE b.which_day = 0 AND b.number > 0 AND d.which_day > 0
    GROUP BY ALL
)
SELECT program_id, key, course_week, count(*) AS series_count,
       quantile_cont(change, 0.25) AS p25_pct, median(change) AS median_pct,
       quantile_cont(change, 0.75) AS p75_pct
FROM changes
GROUP BY ALL
