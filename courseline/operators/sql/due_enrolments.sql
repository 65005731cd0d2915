-- uses: due_classes, registered_roster
SELECT * FROM registered_roster JOIN due_classes USING (class_id)
