-- uses: enrolment_windows
SELECT *, (overlap_end - overlap_start)::INT AS overlap_days,
       (SELECT count(*) FROM client_entries e
        WHERE e.client_id = p.client_id AND date >= overlap_start AND date < overlap_end)
           AS shared_entries
FROM (SELECT client_id, a.class_id AS class_a, b.class_id AS class_b,
             greatest(a.started_at, b.started_at) AS overlap_start,
             least(a.course_end, b.course_end) AS overlap_end
      FROM enrolment_windows a JOIN enrolment_windows b USING (client_id)
      WHERE a.class_id < b.class_id AND a.started_at IS NOT NULL AND b.started_at IS NOT NULL) p
WHERE overlap_start < overlap_end
