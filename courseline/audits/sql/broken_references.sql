SELECT 'order_class' AS rule, count(*) AS checked_rows,
       count(*) FILTER (NOT EXISTS (FROM classes WHERE id = group_class_id)) AS broken_rows
FROM class_orders WHERE group_class_id IS NOT NULL
UNION ALL
SELECT 'leave_order', count(*), count(*) FILTER (NOT EXISTS (
    FROM class_orders o WHERE o.group_class_id = l.group_class_id AND o.client_id = l.client_id))
FROM service_leaves l WHERE group_class_id IS NOT NULL AND client_id IS NOT NULL
UNION ALL
SELECT 'entry_document', count(*),
       count(*) FILTER (NOT EXISTS (FROM measurements WHERE id = measurement_id))
FROM client_entries WHERE measurement_id IS NOT NULL
UNION ALL
SELECT 'entry_client', count(*), count(*) - count(*) FILTER (client_id = member_id)
FROM client_entries JOIN measurements ON id = measurement_id
UNION ALL
SELECT 'entry_date', count(*), count(*) - count(*) FILTER (e.date = m.date)
FROM client_entries e JOIN measurements m ON id = measurement_id
UNION ALL
SELECT 'document_client', count(*),
       count(*) FILTER (NOT EXISTS (FROM class_orders WHERE client_id = member_id))
FROM measurements WHERE member_id IS NOT NULL
