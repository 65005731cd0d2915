-- uses: device_documents, document_fields
SELECT provider, key, json_type, count(*) AS document_count,
       count(*) / any_value(objects) AS document_share,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, count(object) OVER (PARTITION BY provider) AS objects FROM device_documents)
JOIN document_fields USING (measurement_id)
GROUP BY ALL
