-- uses: due_enrolments
WITH weeks AS (
    SELECT class_id, client_id, started_at, course_week::INT AS course_week,
           started_at + 7 * (course_week::INT - 1) AS monday
    FROM due_enrolments, generate_series(1, 8) s(course_week)
    WHERE finished_at - started_at >= 56
), marked AS (
    SELECT *, EXISTS (FROM client_entries e
                      WHERE e.client_id = w.client_id AND date - monday BETWEEN 0 AND 6)
              OR EXISTS (FROM class_logs l WHERE l.class_id = w.class_id
                         AND l.client_id = w.client_id AND date - monday BETWEEN 0 AND 6) AS active
    FROM weeks w
)
SELECT date_trunc('month', started_at)::DATE AS cohort_month, course_week,
       count(*) AS enrolment_count, count(*) FILTER (active) AS active_count,
       count(*) FILTER (retained) AS retained_count, avg(retained::INT) AS retained_share
FROM (SELECT *, bool_or(active) OVER (PARTITION BY class_id, client_id ORDER BY course_week DESC)
                    AS retained
      FROM marked)
GROUP BY ALL
