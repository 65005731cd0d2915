WITH leaves AS (
    SELECT group_class_id AS class_id, client_id, start_date, finish_date
    FROM service_leaves
    WHERE group_class_id IS NOT NULL AND client_id IS NOT NULL AND start_date < finish_date
), openings AS (
    SELECT DISTINCT class_id, client_id, start_date AS span_start
    FROM leaves l
    WHERE NOT EXISTS (FROM leaves o WHERE o.class_id = l.class_id AND o.client_id = l.client_id
                      AND o.start_date < l.start_date AND o.finish_date >= l.start_date)
)
SELECT l.class_id, l.client_id, span_start, max(finish_date) AS span_end, count(*) AS leave_count,
       (span_end - span_start)::INT AS span_days,
       (sum(finish_date - start_date) - span_days)::BIGINT AS overcounted_days
FROM leaves l
ASOF JOIN openings o
    ON o.class_id = l.class_id AND o.client_id = l.client_id AND l.start_date >= o.span_start
GROUP BY l.class_id, l.client_id, span_start
