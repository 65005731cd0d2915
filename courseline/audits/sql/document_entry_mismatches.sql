-- uses: device_documents, document_fields
WITH numbers AS (
    SELECT measurement_id, client_id, date, key,
           try_cast(json::VARCHAR AS DECIMAL(18, 6)) AS document_value
    FROM device_documents JOIN document_fields USING (measurement_id)
    WHERE has_entries AND json_type = 'number'
)
SELECT measurement_id, key, document_value, count(e.key) AS entry_count,
       if(entry_count = 0, 'missing', 'different') AS status
FROM numbers LEFT JOIN client_entries e USING (measurement_id, client_id, date, key)
WHERE document_value IS NOT NULL
GROUP BY measurement_id, key, document_value
HAVING count(*) FILTER (try_cast(number_value AS DECIMAL(18, 6)) = document_value) = 0
