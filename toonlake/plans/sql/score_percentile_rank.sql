-- Inclusive percentile rank among distinct scores, truncated to 3 dp.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
)
SELECT d.mal_id, d.mal_score,
       CASE WHEN n.n = 1 THEN 1.0 ELSE CAST((r.rk - 1) * 1000 // (n.n - 1) AS DOUBLE) / 1000 END AS percentile_rank
FROM dim_anime d JOIN (SELECT mal_score, DENSE_RANK() OVER (ORDER BY mal_score) AS rk FROM (SELECT DISTINCT mal_score FROM dim_anime WHERE mal_score IS NOT NULL)) r
ON d.mal_score = r.mal_score, (SELECT COUNT(DISTINCT mal_score) AS n FROM dim_anime) n
