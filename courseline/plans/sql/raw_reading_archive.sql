SELECT table_name, place, date_trunc('month', date)::DATE AS month_start,
       count(*) AS row_count, count(DISTINCT client) AS client_count
FROM (SELECT *,
             CASE WHEN date < '2025-01-01' AND NOT EXISTS (
                 FROM class_orders o JOIN classes c ON c.id = o.group_class_id
                 WHERE o.client_id = r.client AND o.aasm_state = 'registered'
                   AND coalesce(c.finished_at >= '2025-01-01', true) AND c.started_at <= r.date + 7)
             THEN 'archive' ELSE 'live' END AS place
      FROM (SELECT 'client_entries' AS table_name, client_id AS client, date FROM client_entries
            UNION ALL SELECT 'measurements', member_id, date FROM measurements) r)
GROUP BY ALL
