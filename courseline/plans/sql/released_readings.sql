-- uses: log_numbers
-- The rows of the pseudonymous export, without the pseudonyms.
SELECT program_id, start_quarter, key, which_day, source, number AS value
FROM (SELECT DISTINCT program_id, date_trunc('quarter', started_at)::DATE AS start_quarter, key,
                      class_id, client_id, which_day, source, number
      FROM log_numbers
      WHERE number IS NOT NULL)
QUALIFY count(DISTINCT client_id) OVER (PARTITION BY program_id, start_quarter, key) >= 5
