-- uses: course_weights
SELECT *, if(previous_loss > 0, regain / previous_loss, NULL) AS regain_share
FROM (SELECT client_id, class_id, lag(class_id) OVER courses AS previous_class_id,
             (started_at - lag(started_at + last_day - 1) OVER courses)::INT AS gap_days,
             (lag(baseline - final) OVER courses)::DECIMAL(18, 6) AS previous_loss,
             (baseline - lag(final) OVER courses)::DECIMAL(18, 6) AS regain
      FROM course_weights
      WHERE started_at IS NOT NULL
      WINDOW courses AS (PARTITION BY client_id ORDER BY started_at, class_id))
WHERE previous_class_id IS NOT NULL
