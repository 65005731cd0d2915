-- uses: day_weights
WITH calendar AS (
    SELECT class_id, client_id, unnest(generate_series(min(which_day), max(which_day)))::INT AS day
    FROM day_weights
    WHERE which_day > 0
    GROUP BY class_id, client_id
), filled AS (
    SELECT c.class_id, c.client_id, day AS which_day, day = a.which_day AS measured,
           a.weight AS carried_weight, day - a.which_day AS days_since,
           a.weight + if(measured, 0, (b.weight - a.weight)::DOUBLE * days_since
                                          / (b.which_day - a.which_day)) AS filled_weight
    FROM calendar c
    ASOF JOIN day_weights a
        ON a.class_id = c.class_id AND a.client_id = c.client_id AND day >= a.which_day
    ASOF JOIN day_weights b
        ON b.class_id = c.class_id AND b.client_id = c.client_id AND day <= b.which_day
)
SELECT *, avg(filled_weight) OVER (
              PARTITION BY class_id, client_id ORDER BY which_day ROWS 6 PRECEDING) AS week_mean
FROM filled
