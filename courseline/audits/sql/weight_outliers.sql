WITH weighings AS (
    SELECT DISTINCT client_id, date, number_value AS weight
    FROM client_entries
    WHERE key = 'weight' AND number_value IS NOT NULL
), neighbourhoods AS (
    SELECT w.*, list(n.weight ORDER BY n.weight) AS sorted, count(*) AS n
    FROM weighings w JOIN weighings n ON w.client_id = n.client_id AND abs(w.date - n.date) <= 7
    GROUP BY ALL
), middles AS (
    SELECT *, sorted[(n + 1) // 2] AS low, sorted[n // 2 + 1] AS high FROM neighbourhoods
)
SELECT client_id, date, weight, (low + high) / 2 AS median_weight, n AS neighbour_count
FROM middles
WHERE n >= 5 AND abs((weight - low) + (weight - high)) > 20
