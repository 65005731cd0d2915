-- uses: day_weights
WITH endings AS (
    SELECT program_id, min(d.which_day) FILTER (d.weight <= 0.95 * b.weight) AS goal_day,
           coalesce(goal_day, max(d.which_day)) AS end_day
    FROM day_weights b
    JOIN day_weights d USING (class_id, client_id)
    JOIN classes ON id = class_id
    WHERE b.which_day = 0 AND d.which_day > 0 AND program_id IS NOT NULL
    GROUP BY program_id, class_id, client_id
), days AS (
    SELECT program_id, end_day AS which_day,
           (SELECT count(*) FROM endings o
            WHERE o.program_id = e.program_id AND o.end_day >= e.end_day) AS at_risk,
           count(goal_day) AS reached, count(*) - count(goal_day) AS censored
    FROM endings e
    GROUP BY program_id, end_day
)
SELECT *, product(1 - reached / at_risk) OVER (PARTITION BY program_id ORDER BY which_day)
              AS not_reached_share
FROM days
