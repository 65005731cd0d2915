-- The stored log with each value as a number, where it reads as one.
SELECT *,
       CASE WHEN regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(value AS DECIMAL(18, 6)) END AS number
FROM class_logs
