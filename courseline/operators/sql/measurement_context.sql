-- uses: device_documents
SELECT DISTINCT class_id, d.client_id, measurement_id, date, provider,
       program_id, user_id, started_at, finished_at
FROM backfill_requests
JOIN device_documents d USING (measurement_id)
JOIN classes c ON c.id = class_id
JOIN class_orders o ON o.group_class_id = class_id AND o.client_id = d.client_id
