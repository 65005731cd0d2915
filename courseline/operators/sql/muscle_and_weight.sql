-- uses: log_numbers
SELECT program_id, class_id, started_at, finished_at, client_id, week, date, source,
       by_measurements, user_id,
       (sum(number) FILTER (key != 'weight'))::DECIMAL(28, 6) AS muscle,
       max(number) FILTER (key = 'weight') AS weight
FROM log_numbers
WHERE regexp_full_match(key, '(?s)weight|(left|right).*muscle')
GROUP BY ALL
