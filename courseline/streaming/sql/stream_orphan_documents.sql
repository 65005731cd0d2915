-- uses: device_documents
SELECT measurement_id, client_id, date, provider
FROM device_documents
WHERE provider != 'FileUpload' AND NOT has_entries
