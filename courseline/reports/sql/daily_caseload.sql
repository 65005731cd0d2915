-- uses: enrolment_windows
WITH days AS (
    SELECT *, started_at + unnest(range(course_end - started_at))::INT AS date
    FROM enrolment_windows
    WHERE user_id IS NOT NULL AND started_at < course_end
)
SELECT user_id, date, count(*) AS enrolment_count, count(DISTINCT class_id) AS class_count,
       count(DISTINCT client_id) AS client_count,
       count(*) FILTER (date >= finished_at) AS extension_count,
       count(*) FILTER (EXISTS (
           FROM service_leaves l WHERE group_class_id = class_id AND l.client_id = d.client_id
           AND date >= start_date AND date < finish_date)) AS on_leave_count
FROM days d
GROUP BY user_id, date
