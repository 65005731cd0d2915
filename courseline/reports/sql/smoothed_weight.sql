-- uses: day_weights
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY class_id, client_id ORDER BY which_day) AS step
    FROM day_weights
    WHERE which_day > 0
), trend AS (
    SELECT *, weight::DOUBLE AS trend_weight FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, trend_weight + greatest(-5, least(5, d.weight - trend_weight))
                                   * (1 - 0.8 ** (d.which_day - t.which_day))
    FROM trend t
    JOIN days d ON d.class_id = t.class_id AND d.client_id = t.client_id AND d.step = t.step + 1
)
SELECT * EXCLUDE (step) FROM trend
