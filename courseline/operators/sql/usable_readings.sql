SELECT client_id, date, key,
       CASE WHEN number_value IS NULL THEN replace(string_value, chr(39), '')
            ELSE rtrim(rtrim(number_value::VARCHAR, '0'), '.') END AS value,
       coalesce(source, -1) AS source,
       coalesce(measurement_id, 0) AS by_measurements,
       created_at, updated_at
FROM client_entries
WHERE (number_value IS NOT NULL OR string_value IS NOT NULL)
  AND right(key, 3) NOT IN ('min', 'max')
