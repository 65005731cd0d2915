-- uses: day_weights
SELECT class_id, client_id, count(*) AS weighed_days,
       7 * regr_slope(weight, which_day) AS kg_per_week,
       regr_intercept(weight, which_day) + regr_slope(weight, which_day) AS start_weight,
       if(count(DISTINCT weight) > 1, corr(weight, which_day) ** 2, NULL) AS r_squared
FROM day_weights
WHERE which_day > 0
GROUP BY ALL
HAVING count(*) >= 3
