-- Every document with its source code, its entry flag and its data if that is a JSON object.
SELECT id AS measurement_id, member_id AS client_id, date, provider, data,
       coalesce(list_position(
           ['fora', 'omron', 'InBody', 'FileUpload', 'AbdominalUltrasound', 'soft_bio', 'imedtac',
            'TG3D', 'app', 'pro_web', 'accu', 'phalanx', 'tanita', 'manual'], provider), 0) - 1
           AS source,
       EXISTS (SELECT 1 FROM client_entries e
               WHERE e.measurement_id = m.id AND e.client_id = m.member_id AND e.date = m.date)
           AS has_entries,
       CASE WHEN json_valid(data) AND regexp_matches(data, '^\s*\{') THEN data END AS object
FROM measurements m
