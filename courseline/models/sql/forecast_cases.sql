-- uses: day_weights
SELECT class_id, client_id, if(started_at < '2024-01-01', 'train', 'test') AS split,
       median(weight::DOUBLE) FILTER (which_day BETWEEN 22 AND 28) AS mid_weight,
       median(weight::DOUBLE) FILTER (which_day BETWEEN 50 AND 56) AS final_weight
FROM day_weights JOIN classes ON id = class_id
WHERE started_at IS NOT NULL
GROUP BY ALL
HAVING min(which_day) <= 7 AND mid_weight IS NOT NULL AND final_weight IS NOT NULL
