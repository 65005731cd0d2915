-- uses: class_log_history
SELECT * FROM class_log_history WHERE finished_at = DATE '2025-01-13'
