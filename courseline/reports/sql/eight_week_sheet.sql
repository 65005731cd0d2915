WITH cells AS (
    SELECT class_id, client_id, key, (which_day + 6) // 7 AS cell, max(program_id) AS program_id,
           last(value ORDER BY date, which_day, by_measurements, source, value) AS value
    FROM class_logs
    WHERE which_day BETWEEN 0 AND 56
    GROUP BY ALL
)
SELECT * EXCLUDE (line), line[0] AS baseline,
       line[1] AS week_1, line[2] AS week_2, line[3] AS week_3, line[4] AS week_4,
       line[5] AS week_5, line[6] AS week_6, line[7] AS week_7, line[8] AS week_8
FROM (SELECT class_id, client_id, key, max(program_id) AS program_id,
             map(list(cell), list(value)) AS line
      FROM cells
      GROUP BY ALL)
