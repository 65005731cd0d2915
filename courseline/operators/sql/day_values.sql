-- uses: log_numbers
SELECT class_id, client_id, key, which_day, max(number) AS number
FROM log_numbers
WHERE number IS NOT NULL AND which_day >= 0
GROUP BY ALL
