-- uses: due_enrolments, device_documents
SELECT class_id, client_id, measurement_id, date, provider
FROM due_enrolments JOIN device_documents USING (client_id)
WHERE date >= started_at AND date < finished_at AND provider != 'FileUpload'
