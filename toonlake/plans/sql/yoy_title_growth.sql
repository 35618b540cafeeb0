-- Titles per year and growth against the calendar year before.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
)
SELECT a.season_year, a.titles, COALESCE((a.titles - b.titles) / CAST(b.titles AS DOUBLE), 0) AS growth
FROM (SELECT season_year, COUNT(*) AS titles FROM dim_anime WHERE season_year IS NOT NULL GROUP BY 1) a
LEFT JOIN (SELECT season_year, COUNT(*) AS titles FROM dim_anime WHERE season_year IS NOT NULL GROUP BY 1) b
ON b.season_year = a.season_year - 1
