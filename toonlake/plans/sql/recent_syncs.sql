-- The ten newest log rows by id.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id DESC) AS INTEGER) AS position, * FROM sync_log ORDER BY id DESC LIMIT 10
