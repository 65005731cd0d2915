-- uses: due_enrolments
WITH RECURSIVE courses AS (
    SELECT * FROM due_enrolments WHERE started_at < finished_at
), links AS (
    SELECT c.client_id, c.class_id, c.started_at,
           last(p.class_id ORDER BY p.finished_at, p.class_id) AS previous_class_id
    FROM courses c
    LEFT JOIN courses p
        ON p.client_id = c.client_id AND c.started_at - p.finished_at BETWEEN 0 AND 28
    GROUP BY ALL
), chains AS (
    SELECT *, class_id AS first_class_id, started_at AS first_start, 1 AS course_number
    FROM links
    WHERE previous_class_id IS NULL
    UNION ALL
    SELECT l.*, first_class_id, first_start, course_number + 1
    FROM chains c JOIN links l ON l.client_id = c.client_id AND l.previous_class_id = c.class_id
)
SELECT client_id, class_id, previous_class_id, first_class_id, course_number,
       (started_at - first_start + 1)::INT AS journey_day
FROM chains
