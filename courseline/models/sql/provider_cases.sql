-- uses: device_documents, document_fields
SELECT measurement_id, source,
       CASE WHEN source = -1 THEN 'apply' WHEN date < '2025-01-01' THEN 'train'
            ELSE 'test' END AS split
FROM device_documents SEMI JOIN document_fields USING (measurement_id)
