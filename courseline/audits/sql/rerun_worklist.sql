-- uses: enrolment_windows, usable_readings
SELECT class_id, strftime(finished_at, '%Y%m%d') AS run_date,
       count(*) AS missed_readings,
       count(*) FILTER (date >= finished_at) AS extension_readings,
       count(DISTINCT client_id) AS client_count,
       greatest(max(created_at), max(updated_at)) AS last_written
FROM enrolment_windows JOIN usable_readings USING (client_id)
WHERE date >= started_at - 7 AND date < course_end
  AND (created_at >= finished_at + 1 OR updated_at >= finished_at + 1)
GROUP BY ALL
