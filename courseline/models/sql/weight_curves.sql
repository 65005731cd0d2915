-- uses: day_weights
WITH fortnights AS (
    SELECT class_id, client_id, (d.which_day - 1) // 14 AS fortnight,
           greatest(80, least(120, median(100 * d.weight::DOUBLE / b.weight))) AS pct
    FROM day_weights b JOIN day_weights d USING (class_id, client_id)
    WHERE b.which_day = 0 AND d.which_day BETWEEN 1 AND 56
    GROUP BY ALL
)
SELECT * EXCLUDE (curve), curve[1] AS pct_1, curve[2] AS pct_2, curve[3] AS pct_3, curve[4] AS pct_4
FROM (SELECT class_id, client_id, list(pct ORDER BY fortnight) AS curve
      FROM fortnights
      GROUP BY ALL)
WHERE len(curve) = 4
