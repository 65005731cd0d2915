WITH kept AS (
    SELECT client_id, date, key, source, number_value
    FROM client_entries
    WHERE number_value > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client_id, date, key, source
        ORDER BY created_at DESC NULLS FIRST, updated_at DESC NULLS FIRST, number_value DESC)
), pairs AS (
    SELECT key, a.source AS source_a, b.source AS source_b,
           (b.number_value - a.number_value)::DOUBLE AS difference
    FROM kept a JOIN kept b USING (client_id, date, key)
    WHERE a.source < b.source
)
SELECT key, source_a, source_b, count(*) AS pair_count, avg(difference) AS mean_diff,
       median(difference) AS median_diff, stddev_samp(difference) AS sd_diff
FROM pairs
GROUP BY ALL
