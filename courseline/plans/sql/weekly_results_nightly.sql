-- uses: class_log_daily_run
SELECT COLUMNS(*)::VARCHAR
FROM (SELECT DISTINCT ON (class_id, client_id, key, week) *
      FROM (FROM class_logs UNION FROM class_log_daily_run)
      ORDER BY (date, which_day, by_measurements, source, value,
                user_id, program_id, started_at, finished_at) DESC)
