-- uses: day_values
SELECT class_id, client_id, key,
       max(number) FILTER (which_day = 0) AS baseline_value,
       arg_max(number, which_day) AS final_value,
       max(which_day) AS last_day,
       count(*) FILTER (which_day > 0) AS measured_days,
       (final_value::DECIMAL(19, 6) - baseline_value)::DECIMAL(19, 6) AS value_change,
       100 * value_change::DOUBLE / nullif(baseline_value, 0) AS change_pct
FROM day_values
GROUP BY class_id, client_id, key
HAVING measured_days > 0
