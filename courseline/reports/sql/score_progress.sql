-- uses: log_numbers
WITH scans AS (
    SELECT class_id, client_id, date, source, by_measurements,
           max(number) FILTER (key = 'weight') AS weight,
           sum(number) FILTER (key != 'weight') AS muscle
    FROM (SELECT class_id, client_id, date, source, by_measurements, key, max(number) AS number
          FROM log_numbers
          WHERE regexp_full_match(key, 'weight|(left|right)_(arm|leg)_muscle')
          GROUP BY ALL)
    WHERE number > 0
    GROUP BY ALL
    HAVING count(*) = 5
), days AS (
    SELECT DISTINCT ON (class_id, client_id, date) *, 100 * muscle / weight AS score
    FROM scans
    ORDER BY by_measurements DESC, source DESC
)
SELECT class_id, client_id, count(*) AS scan_days, min(date) AS first_date, max(date) AS last_date,
       arg_min(score, date) AS first_score, arg_max(score, date) AS last_score,
       (arg_max(weight, date) - arg_min(weight, date))::DOUBLE AS weight_change,
       (arg_max(muscle, date) - arg_min(muscle, date))::DOUBLE AS muscle_change
FROM days
GROUP BY ALL
HAVING count(*) > 1
