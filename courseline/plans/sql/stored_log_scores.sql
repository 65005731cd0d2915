-- uses: muscle_and_weight
-- Scores are worked out in whole millionths, because DuckDB divides decimals as doubles.
WITH scans AS (
    SELECT *, (muscle * 1000000)::HUGEINT AS m, (weight::DECIMAL(28, 6) * 1000000)::HUGEINT AS w
    FROM muscle_and_weight
    WHERE muscle IS NOT NULL AND weight != 0
)
SELECT program_id, class_id, started_at, finished_at, 'so_score' AS key, client_id, week,
       (date - started_at + 1)::INT AS which_day, date,
       ((sign(m) * sign(w) * ((20000 * abs(m) + abs(w)) // (2 * abs(w))))::DECIMAL(32, 0)
           * 0.01)::VARCHAR AS value,
       source, by_measurements, user_id
FROM scans
