-- uses: baseline_readings, daily_last_readings, orphan_backfill_rows
SELECT DISTINCT *,
       concat_ws('; ',
           CASE WHEN program_id IS NULL THEN 'program_id is null' END,
           CASE WHEN key IS NULL THEN 'key is null' END,
           CASE WHEN value IS NULL THEN 'value is null' END,
           CASE WHEN user_id IS NULL THEN 'user_id is null' END,
           CASE WHEN length(key) > 64 THEN 'key is longer than 64 characters' END,
           CASE WHEN length(value) > 32 THEN 'value is longer than 32 characters' END) AS reason
FROM (FROM baseline_readings UNION ALL FROM daily_last_readings UNION ALL FROM orphan_backfill_rows)
