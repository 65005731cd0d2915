SELECT 'classes' AS table_name, column_name, row_count, row_count - counts[1] AS null_count,
       counts[2] AS distinct_count, row_count - distinct_rows AS repeated_rows
FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM classes)
      ON * INTO NAME column_name VALUE counts),
     (SELECT count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM classes t)
UNION ALL
SELECT 'class_orders' AS table_name, column_name, row_count, row_count - counts[1] AS null_count,
       counts[2] AS distinct_count, row_count - distinct_rows AS repeated_rows
FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM class_orders)
      ON * INTO NAME column_name VALUE counts),
     (SELECT count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM class_orders t)
UNION ALL
SELECT 'service_leaves' AS table_name, column_name, row_count, row_count - counts[1] AS null_count,
       counts[2] AS distinct_count, row_count - distinct_rows AS repeated_rows
FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM service_leaves)
      ON * INTO NAME column_name VALUE counts),
     (SELECT count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM service_leaves t)
UNION ALL
SELECT 'client_entries' AS table_name, column_name, row_count, row_count - counts[1] AS null_count,
       counts[2] AS distinct_count, row_count - distinct_rows AS repeated_rows
FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM client_entries)
      ON * INTO NAME column_name VALUE counts),
     (SELECT count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM client_entries t)
UNION ALL
SELECT 'measurements' AS table_name, column_name, row_count, row_count - counts[1] AS null_count,
       counts[2] AS distinct_count, row_count - distinct_rows AS repeated_rows
FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM measurements)
      ON * INTO NAME column_name VALUE counts),
     (SELECT count(*) AS row_count, count(DISTINCT t) AS distinct_rows FROM measurements t)
