SELECT group_class_id AS class_id, client_id,
       coalesce(sum(finish_date - start_date), 0)::INT AS leave_days,
       (floor(leave_days / 7) * 7)::INT AS extension_days
FROM service_leaves
WHERE group_class_id IS NOT NULL AND client_id IS NOT NULL
GROUP BY group_class_id, client_id
