-- uses: course_outcomes
SELECT a.key AS key_a, b.key AS key_b, count(*) AS enrolment_count,
       CASE WHEN count(DISTINCT a.value_change) > 1 AND count(DISTINCT b.value_change) > 1
            THEN corr(a.value_change, b.value_change) END AS correlation
FROM course_outcomes a JOIN course_outcomes b USING (class_id, client_id)
WHERE a.key < b.key AND a.value_change IS NOT NULL AND b.value_change IS NOT NULL
GROUP BY ALL
HAVING enrolment_count >= 5
