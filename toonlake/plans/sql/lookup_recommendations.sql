-- Ten best stored neighbours in the catalogue per title.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
)
SELECT anime_id, CAST(position AS INTEGER) AS position, recommended_anime_id, title, similarity_score, reason FROM (
    SELECT e.anime_id, e.recommended_anime_id, d.title, CAST(e.similarity_score AS DOUBLE) AS similarity_score,
           e.explanation AS reason,
           ROW_NUMBER() OVER (PARTITION BY e.anime_id ORDER BY e.similarity_score DESC, e.recommended_anime_id) AS position
    FROM published_similarity e JOIN dim_anime d ON e.recommended_anime_id = d.mal_id) WHERE position <= 10
