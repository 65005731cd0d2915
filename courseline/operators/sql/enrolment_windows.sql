-- uses: due_enrolments, leave_extension
SELECT e.*,
       coalesce(l.leave_days, 0) AS leave_days,
       coalesce(l.extension_days, 0) AS extension_days,
       finished_at + coalesce(l.extension_days, 0) AS course_end
FROM due_enrolments e LEFT JOIN leave_extension l USING (class_id, client_id)
