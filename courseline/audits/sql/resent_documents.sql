-- uses: device_documents
SELECT measurement_id, min(measurement_id) OVER copies AS original_id, client_id, date, provider,
       count(*) OVER copies AS copy_count, has_entries
FROM device_documents
WHERE client_id IS NOT NULL AND date IS NOT NULL AND provider IS NOT NULL AND data IS NOT NULL
WINDOW copies AS (PARTITION BY client_id, date, provider, data)
QUALIFY measurement_id != original_id
