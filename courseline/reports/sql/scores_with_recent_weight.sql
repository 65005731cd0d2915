-- uses: last_day_numbers
WITH scans AS (
    SELECT client_id, date, sum(number_value::DOUBLE) AS limb_muscle
    FROM last_day_numbers
    WHERE regexp_full_match(key, '(left|right)_(arm|leg)_muscle')
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT s.*, max(w.date) AS weight_date, arg_max(number_value::DOUBLE, w.date) AS weight,
       100 * limb_muscle / weight AS score
FROM scans s
LEFT JOIN last_day_numbers w
    ON w.client_id = s.client_id AND key = 'weight' AND s.date - w.date BETWEEN 0 AND 7
GROUP BY s.client_id, s.date, limb_muscle
