-- Twenty equal-width score bins from 1 to 10; scores below 1 in bin 0.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
)
SELECT CAST(bin AS INTEGER) AS bin, CASE WHEN bin = 0 THEN 0.0 ELSE (100 + 45 * (bin - 1)) / 100.0 END AS lower, COUNT(*) AS titles
FROM (SELECT CASE WHEN ROUND(mal_score * 100) < 100 THEN 0
                  ELSE LEAST(CAST(ROUND(mal_score * 100) AS BIGINT) - 100, 100000) // 45 + 1 END AS raw_bin FROM dim_anime
      WHERE mal_score IS NOT NULL), LATERAL (SELECT LEAST(raw_bin, 20) AS bin) GROUP BY bin
