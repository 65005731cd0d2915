-- uses: device_documents, document_fields
SELECT measurement_id, client_id, date, source, key,
       CASE json_type
           WHEN 'string'
               THEN trim(regexp_replace(replace(json ->> '$', '"', ''), ' +', ' ', 'g'), ' ')
           WHEN 'null' THEN 'null'
           ELSE json::VARCHAR END AS value
FROM device_documents LEFT JOIN document_fields USING (measurement_id)
WHERE key IS NOT NULL OR object IS NULL
