-- uses: course_weights
SELECT CASE grouping(program_id, user_id, class_id)
           WHEN 0 THEN 'class' WHEN 1 THEN 'dietitian' WHEN 3 THEN 'program'
           ELSE 'all' END AS scope,
       program_id, user_id, class_id,
       count(*) AS enrolment_count, count(DISTINCT client_id) AS client_count,
       count(*) FILTER (goal_met) AS goal_count,
       avg(loss_pct) AS mean_loss_pct, median(loss_pct) AS median_loss_pct
FROM course_weights
WHERE program_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ROLLUP (program_id, user_id, class_id)
HAVING count(*) > 0
