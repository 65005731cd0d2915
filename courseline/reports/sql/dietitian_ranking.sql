-- uses: course_weights
SELECT *, rank() OVER (PARTITION BY program_id ORDER BY goal_share DESC)::INT AS place
FROM (SELECT program_id, user_id, count(*) AS enrolment_count,
             count(DISTINCT class_id) AS class_count, count(*) FILTER (goal_met) AS goal_count,
             goal_count / enrolment_count AS goal_share
      FROM course_weights
      WHERE program_id IS NOT NULL AND user_id IS NOT NULL
      GROUP BY program_id, user_id
      HAVING count(*) >= 5)
