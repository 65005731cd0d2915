-- uses: log_numbers
SELECT class_id, client_id, key, date, count(*) AS log_rows,
       count(DISTINCT value) AS value_count, count(DISTINCT source) AS source_count,
       if(count(number) > 1, max(number)::DECIMAL(19, 6) - min(number), NULL)::DECIMAL(19, 6)
           AS spread
FROM log_numbers
WHERE which_day != 0
GROUP BY ALL
HAVING value_count > 1
