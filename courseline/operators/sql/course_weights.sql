-- uses: day_weights
SELECT class_id, client_id, program_id, user_id, started_at,
       b.weight AS baseline, f.weight AS final, f.which_day AS last_day,
       100 * (b.weight - f.weight)::DOUBLE / b.weight AS loss_pct,
       f.weight <= 0.95 * b.weight AS goal_met
FROM day_weights b
JOIN day_weights f USING (class_id, client_id)
JOIN classes ON id = class_id
WHERE b.which_day = 0 AND f.which_day > 0
QUALIFY f.which_day = max(f.which_day) OVER (PARTITION BY class_id, client_id)
