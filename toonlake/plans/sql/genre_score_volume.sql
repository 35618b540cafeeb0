-- Per genre name: distinct titles and their mean score.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
),
seen_genres AS (
    SELECT DISTINCT g.mal_id AS genre_id, g.name AS genre_name, g.type AS genre_type
    FROM (SELECT unnest(genres) AS g FROM anime_titles) WHERE g.mal_id IS NOT NULL
), dim_genre AS (
    SELECT DENSE_RANK() OVER (ORDER BY s.genre_id) AS genre_key, s.genre_id AS mal_genre_id, s.genre_name,
           COALESCE(s.genre_type, 'genre') AS genre_type, COALESCE(m.parent_category, 'General') AS parent_category
    FROM seen_genres s LEFT JOIN genre_mapping m ON s.genre_id = m.genre_id
),
genre_elements AS (
    SELECT anime_key, g.mal_id AS genre_id FROM (SELECT anime_key, unnest(genres) AS g FROM dim_anime)
    WHERE g.mal_id IS NOT NULL
), bridge_anime_genre AS (
    SELECT e.anime_key, dg.genre_key,
           ROW_NUMBER() OVER (PARTITION BY e.anime_key ORDER BY dg.genre_key) = 1 AS is_primary_genre
    FROM genre_elements e JOIN dim_genre dg ON e.genre_id = dg.mal_genre_id
),
prior AS (
    SELECT SUM(CAST(ROUND(mal_score * 100) AS HUGEINT)) AS s, CAST(COUNT(*) AS HUGEINT) AS k
    FROM dim_anime WHERE mal_score > 0
), scorecard AS (
    SELECT d.anime_key, d.mal_id, d.title, d.type, d.mal_score, d.scored_by, d.popularity_rank, d.members, d.season,
           d.season_year,
           CASE WHEN d.mal_score IS NOT NULL THEN CAST((2 * (CAST(COALESCE(d.scored_by, 0) AS HUGEINT)
                    * CAST(ROUND(d.mal_score * 100) AS HUGEINT) * p.k + 1000 * p.s) * 10000
                    + 100 * p.k * (CAST(COALESCE(d.scored_by, 0) AS HUGEINT) + 1000))
                // (2 * 100 * p.k * (CAST(COALESCE(d.scored_by, 0) AS HUGEINT) + 1000)) AS DOUBLE) / 10000
           END AS bayesian_weighted_score
    FROM dim_anime d, prior p
)
SELECT t.genre_name, COUNT(*) AS total_titles, CAST((2 * SUM(CAST(ROUND(s.mal_score * 100) AS HUGEINT)) + COUNT(s.mal_score)) // (2 * COUNT(s.mal_score)) AS DOUBLE) / 100 AS avg_score
FROM (SELECT DISTINCT g.genre_name, b.anime_key FROM bridge_anime_genre b JOIN dim_genre g ON b.genre_key = g.genre_key) t
JOIN scorecard s ON t.anime_key = s.anime_key GROUP BY 1
