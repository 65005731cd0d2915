-- uses: orphan_backfill_rows
SELECT *
FROM orphan_backfill_rows
WHERE COLUMNS(*) IS NOT NULL AND length(key) <= 64 AND length(value) <= 32
