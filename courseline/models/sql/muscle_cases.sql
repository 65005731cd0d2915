WITH undisputed AS (
    SELECT client_id, date, key, min(number_value) AS number
    FROM client_entries
    WHERE number_value > 0
    GROUP BY ALL
    HAVING count(DISTINCT number_value) = 1
), limbs AS (
    SELECT client_id, date, sum(number::DOUBLE) AS limb_muscle
    FROM undisputed
    WHERE regexp_full_match(key, '(left|right)_(arm|leg)_muscle')
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT client_id, date,
       CASE WHEN limb_muscle IS NULL THEN 'apply' WHEN date < '2025-01-01' THEN 'train'
            ELSE 'test' END AS split,
       w.number::DOUBLE AS weight, f.number::DOUBLE AS body_fat, limb_muscle
FROM undisputed w
JOIN undisputed f USING (client_id, date)
LEFT JOIN limbs USING (client_id, date)
WHERE w.key = 'weight' AND w.number BETWEEN 30 AND 300 AND f.key = 'body_fat' AND f.number < 100
