-- uses: stored_log_scores
SELECT * FROM stored_log_scores
