-- Cursor of the latest successful metadata sync by log id.
SELECT CASE WHEN COUNT(*) = 0 THEN 0 ELSE arg_max(last_mal_id, id) END AS cursor,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE arg_max(last_synced_at, id) END AS synced_at
FROM sync_log WHERE entity = 'anime_metadata' AND status = 'success'
