-- Titles containing 'ka no' ignoring case, first ten by id.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mal_id) AS INTEGER) AS position, mal_id, title, mal_score AS score
FROM dim_anime WHERE contains(lower(title), 'ka no') ORDER BY mal_id LIMIT 10
