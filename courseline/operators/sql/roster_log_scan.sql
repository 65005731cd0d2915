-- uses: registered_roster
SELECT * FROM class_logs SEMI JOIN registered_roster USING (class_id, client_id)
