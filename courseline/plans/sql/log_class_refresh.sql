-- uses: registered_roster
SELECT DISTINCT l.* REPLACE (coalesce(c.program_id, l.program_id) AS program_id,
                             coalesce(c.user_id, l.user_id) AS user_id)
FROM class_logs l
ANTI JOIN (SELECT group_class_id AS class_id, client_id FROM class_orders
           EXCEPT FROM registered_roster) withdrawn USING (class_id, client_id)
LEFT JOIN classes c ON c.id = l.class_id
