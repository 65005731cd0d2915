-- uses: log_numbers
WITH scans AS (
    SELECT * EXCLUDE (key, value, which_day, number),
           count(DISTINCT key) FILTER (key != 'weight') AS limbs,
           count(*) FILTER (key != 'weight') AS limb_rows,
           100 * sum(number) FILTER (key != 'weight')
               / nullif(max(number) FILTER (key = 'weight'), 0) AS score
    FROM log_numbers
    WHERE number IS NOT NULL AND regexp_full_match(key, '(?s)weight|(left|right).*muscle')
    GROUP BY ALL
)
SELECT source, limbs::INT AS limbs, limb_rows > limbs AS repeated_limb,
       count(*) AS group_count, count(score) AS scored_count, median(score) AS median_score
FROM scans
WHERE limb_rows > 0
GROUP BY ALL
