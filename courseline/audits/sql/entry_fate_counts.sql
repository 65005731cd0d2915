-- uses: enrolment_windows
WITH fated AS (
    SELECT coalesce(source, -1) AS source, client_id,
           CASE WHEN number_value IS NULL AND string_value IS NULL THEN 'no_value'
                WHEN key IS NULL OR right(key, 3) IN ('min', 'max') THEN 'dropped_key'
                WHEN client_id IS NULL OR date IS NULL THEN 'unplaced'
                WHEN client_id NOT IN (SELECT client_id FROM enrolment_windows) THEN 'not_enrolled'
                WHEN EXISTS (FROM enrolment_windows w WHERE w.client_id = e.client_id
                             AND date >= started_at AND date < course_end AND date < finished_at)
                    THEN 'in_course'
                WHEN EXISTS (FROM enrolment_windows w WHERE w.client_id = e.client_id
                             AND date >= started_at AND date < course_end)
                    THEN 'in_extension'
                WHEN EXISTS (FROM enrolment_windows w WHERE w.client_id = e.client_id
                             AND date - started_at BETWEEN -7 AND 2)
                    THEN 'baseline_only'
                ELSE 'outside' END AS fate
    FROM client_entries e
)
SELECT source, fate, count(*) AS entry_count, count(DISTINCT client_id) AS client_count
FROM fated
GROUP BY ALL
