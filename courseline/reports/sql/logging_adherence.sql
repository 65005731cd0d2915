-- uses: enrolment_windows
-- A course is spelled as one character per day, and its runs are measured in that text.
WITH days AS (
    SELECT class_id, client_id, started_at + unnest(range(course_end - started_at))::INT AS date
    FROM enrolment_windows
    WHERE started_at < course_end
), marked AS (
    SELECT *, EXISTS (FROM client_entries e WHERE e.client_id = d.client_id AND e.date = d.date)
              OR EXISTS (FROM class_logs l WHERE l.class_id = d.class_id
                         AND l.client_id = d.client_id AND l.date = d.date) AS logged
    FROM days d
), spelled AS (
    SELECT class_id, client_id, count(*)::INT AS course_days, sum(logged::INT)::INT AS logged_days,
           string_agg(if(logged, 'x', '-'), '' ORDER BY date) AS course
    FROM marked
    GROUP BY ALL
)
SELECT * EXCLUDE (course), logged_days / course_days AS logged_share,
       list_max([length(run) FOR run IN string_split(course, '-')])::INT AS longest_streak,
       list_max([length(run) FOR run IN string_split(course, 'x')])::INT AS longest_gap
FROM spelled
