SELECT DISTINCT group_class_id AS class_id, client_id
FROM class_orders
WHERE aasm_state = 'registered' AND group_class_id IS NOT NULL AND client_id IS NOT NULL
