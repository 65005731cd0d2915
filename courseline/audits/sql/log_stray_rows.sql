-- uses: leave_extension
WITH findings AS (
    SELECT class_id, client_id, unnest([
        if(date < started_at - 7, 'before_baseline', NULL),
        if(date > started_at + 2 AND date >= finished_at + coalesce(extension_days, 0),
           'after_course', NULL),
        if(which_day NOT IN (0, date - started_at + 1), 'wrong_day', NULL),
        if(week NOT IN (weekofyear(date), weekofyear(started_at) - 1), 'wrong_week', NULL),
        if(right(key, 3) IN ('min', 'max'), 'range_bound', NULL)]) AS finding
    FROM class_logs LEFT JOIN leave_extension USING (class_id, client_id)
)
SELECT class_id, finding, count(*) AS log_rows, count(DISTINCT client_id) AS client_count
FROM findings
WHERE finding IS NOT NULL
GROUP BY ALL
