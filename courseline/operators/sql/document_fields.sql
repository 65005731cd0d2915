-- uses: device_documents
SELECT d.measurement_id, f.key, f.value AS json,
       CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN f.type = 'VARCHAR' THEN 'string'
            ELSE lower(f.type) END AS json_type
FROM device_documents d, json_each(d.object) f
QUALIFY 1 = row_number() OVER (PARTITION BY d.measurement_id, f.key ORDER BY f.id DESC)
