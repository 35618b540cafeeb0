-- Raw values outside the accepted sets and ranges.
SELECT 'anime_ratings.rating' AS rule, CAST(rating AS VARCHAR) AS value, COUNT(*) AS rows FROM anime_ratings
WHERE rating IS NOT NULL AND NOT rating BETWEEN 0 AND 10 GROUP BY 2
UNION ALL SELECT 'anime_ratings.watch_status', watch_status, COUNT(*) FROM anime_ratings
WHERE watch_status IS NOT NULL AND watch_status NOT IN ('completed', 'watching', 'dropped', 'on_hold', 'plan_to_watch') GROUP BY 2
UNION ALL SELECT 'anime_titles.score', CAST(score AS VARCHAR), COUNT(*) FROM anime_titles
WHERE score IS NOT NULL AND NOT score BETWEEN 0 AND 10 GROUP BY 2
UNION ALL SELECT 'anime_titles.season', season, COUNT(*) FROM anime_titles
WHERE season IS NOT NULL AND season NOT IN ('winter', 'spring', 'summer', 'fall') GROUP BY 2
UNION ALL SELECT 'anime_titles.type', type, COUNT(*) FROM anime_titles
WHERE type IS NOT NULL AND type NOT IN ('TV', 'Movie', 'OVA', 'ONA', 'Special', 'Music', 'TV Special') GROUP BY 2
