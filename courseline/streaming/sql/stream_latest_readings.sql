-- uses: usable_readings
SELECT client_id, key, date, value, source,
       count(*) OVER series AS reading_count, min(date) OVER series AS first_date
FROM usable_readings
WHERE client_id IS NOT NULL AND date IS NOT NULL
WINDOW series AS (PARTITION BY client_id, key)
QUALIFY 1 = row_number() OVER (
    series ORDER BY date DESC, created_at DESC NULLS FIRST, updated_at DESC NULLS FIRST,
                    by_measurements DESC, source DESC, value DESC)
