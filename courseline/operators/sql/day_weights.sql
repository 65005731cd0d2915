-- uses: log_numbers
SELECT class_id, client_id, which_day, max(number) AS weight
FROM log_numbers
WHERE key = 'weight' AND number BETWEEN 30 AND 300 AND which_day >= 0
GROUP BY ALL
