-- uses: last_day_numbers
SELECT client_id, date, number_value::DOUBLE AS weight, lag(date) OVER days AS previous_date,
       (lag(number_value) OVER days)::DOUBLE AS previous_weight,
       (number_value - lag(number_value) OVER days)::DOUBLE AS jump
FROM last_day_numbers
WHERE key = 'weight'
WINDOW days AS (PARTITION BY client_id ORDER BY date)
QUALIFY date - previous_date <= 7 AND abs(number_value - lag(number_value) OVER days) > 3
