SELECT client_id, date, key, number_value
FROM client_entries
WHERE client_id IS NOT NULL AND date IS NOT NULL AND number_value > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY client_id, date, key
    ORDER BY created_at DESC NULLS FIRST, updated_at DESC NULLS FIRST, number_value DESC)
