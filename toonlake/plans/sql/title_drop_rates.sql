-- Viewers who finished or dropped each title, by their current row for it.
WITH current_rows AS (
    SELECT anime_id, LOWER(TRIM(watch_status)) AS viewed, episodes_watched FROM anime_ratings
    WHERE user_id IS NOT NULL AND anime_id IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, anime_id ORDER BY updated_at DESC NULLS LAST, rating DESC NULLS LAST,
                               watch_status ASC NULLS LAST, episodes_watched DESC NULLS LAST) = 1
)
SELECT t.mal_id, t.title, COUNT(*) FILTER (viewed = 'completed') AS completed, COUNT(*) FILTER (viewed = 'dropped') AS dropped,
       COUNT(*) FILTER (viewed = 'dropped') / CAST(COUNT(*) AS DOUBLE) AS drop_rate,
       AVG(GREATEST(0.0, LEAST(1.0, episodes_watched / CAST(t.episodes AS DOUBLE))))
           FILTER (viewed = 'dropped' AND episodes_watched IS NOT NULL AND t.episodes >= 1) AS avg_progress_at_drop
FROM current_rows r JOIN anime_titles t ON t.mal_id = r.anime_id
WHERE viewed IN ('completed', 'dropped')
GROUP BY t.mal_id, t.title
