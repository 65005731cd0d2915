SELECT source, month_start, count(*) AS entry_count, count(*) FILTER (lag >= 1) AS late_count,
       quantile_disc(lag, 0.5) AS p50_days, quantile_disc(lag, 0.95) AS p95_days,
       quantile_disc(lag, 0.99) AS p99_days, max(lag) AS max_days
FROM (SELECT coalesce(source, -1) AS source, date_trunc('month', created_at)::DATE AS month_start,
             (created_at::DATE - date)::INT AS lag
      FROM client_entries)
WHERE lag IS NOT NULL
GROUP BY ALL
