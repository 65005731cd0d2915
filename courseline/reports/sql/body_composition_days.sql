-- uses: log_numbers
SELECT class_id, client_id, which_day, m['weight'] AS weight, m['body_fat'] AS body_fat,
       m['waist'] AS waist, m['hip'] AS hip,
       m['left_arm_muscle']::DOUBLE + m['right_arm_muscle'] + m['left_leg_muscle']
           + m['right_leg_muscle'] AS limb_muscle,
       weight::DOUBLE * body_fat / 100 AS fat_mass, waist / hip AS waist_hip_ratio
FROM (SELECT class_id, client_id, which_day, map(list(key), list(number)) AS m
      FROM (SELECT class_id, client_id, which_day, key, max(number) AS number
            FROM log_numbers
            WHERE number > 0
              AND regexp_full_match(key, 'weight|body_fat|waist|hip|(left|right)_(arm|leg)_muscle')
            GROUP BY ALL)
      GROUP BY ALL)
