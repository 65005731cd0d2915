-- uses: log_candidates
-- Scores are worked out in whole millionths, because DuckDB divides decimals as doubles.
WITH accepted AS (
    SELECT * EXCLUDE (reason) FROM log_candidates WHERE reason = ''
), numbered AS (
    SELECT *, (try_cast(value AS DECIMAL(18, 6))::DECIMAL(28, 6) * 1000000)::HUGEINT AS millionths
    FROM accepted
    WHERE regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
), scans AS (
    SELECT * EXCLUDE (key, value, which_day, millionths),
           sum(millionths) FILTER (regexp_full_match(key, '(?s)(left|right).*muscle')) AS m,
           max(millionths) FILTER (key = 'weight') AS w
    FROM numbered
    GROUP BY ALL
)
SELECT * FROM accepted
UNION BY NAME
SELECT * EXCLUDE (m, w), 'so_score' AS key, (date - started_at + 1)::INT AS which_day,
       ((sign(m) * sign(w) * ((20000 * abs(m) + abs(w)) // (2 * abs(w))))::DECIMAL(32, 0)
           * 0.01)::VARCHAR AS value
FROM scans
WHERE m IS NOT NULL AND w != 0
