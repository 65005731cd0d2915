-- uses: device_documents
SELECT provider, date, count(*) AS document_count,
       count(*) FILTER (NOT has_entries) AS unsynced_count,
       count(*) FILTER (object IS NULL) AS unreadable_count,
       unsynced_count / document_count AS unsynced_share
FROM device_documents
WHERE date IS NOT NULL
GROUP BY provider, date
