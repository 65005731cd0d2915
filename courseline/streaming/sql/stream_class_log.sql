-- uses: baseline_readings, daily_last_readings
SELECT *
FROM (FROM baseline_readings UNION ALL FROM daily_last_readings)
WHERE COLUMNS(*) IS NOT NULL AND length(key) <= 64 AND length(value) <= 32
