-- Per studio and genre: distinct titles and their share of the studio's titles with a genre.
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
seen_studios AS (
    SELECT DISTINCT s.mal_id AS mal_studio_id, s.name AS studio_name
    FROM (SELECT unnest(studios) AS s FROM anime_titles) WHERE s.mal_id IS NOT NULL
), dim_studio AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_studio_id) AS studio_key, mal_studio_id, studio_name FROM seen_studios
),
genre_elements AS (
    SELECT anime_key, g.mal_id AS genre_id FROM (SELECT anime_key, unnest(genres) AS g FROM dim_anime)
    WHERE g.mal_id IS NOT NULL
), bridge_anime_genre AS (
    SELECT e.anime_key, dg.genre_key,
           ROW_NUMBER() OVER (PARTITION BY e.anime_key ORDER BY dg.genre_key) = 1 AS is_primary_genre
    FROM genre_elements e JOIN dim_genre dg ON e.genre_id = dg.mal_genre_id
),
studio_elements AS (
    SELECT anime_key, s.mal_id AS studio_id FROM (SELECT anime_key, unnest(studios) AS s FROM dim_anime)
    WHERE s.mal_id IS NOT NULL
), bridge_anime_studio AS (
    SELECT e.anime_key, ds.studio_key, 'studio' AS role
    FROM studio_elements e JOIN dim_studio ds ON e.studio_id = ds.mal_studio_id
)
SELECT l.studio_key, l.genre_name, COUNT(DISTINCT l.anime_key) AS titles,
       COUNT(DISTINCT l.anime_key) / CAST(MAX(t.n) AS DOUBLE) AS share
FROM (SELECT DISTINCT s.studio_key, s.anime_key, g.genre_name FROM bridge_anime_studio s
      JOIN bridge_anime_genre b ON s.anime_key = b.anime_key JOIN dim_genre g ON b.genre_key = g.genre_key) l
JOIN (SELECT s.studio_key, COUNT(DISTINCT s.anime_key) AS n FROM bridge_anime_studio s
      WHERE s.anime_key IN (SELECT anime_key FROM bridge_anime_genre) GROUP BY 1) t ON l.studio_key = t.studio_key
GROUP BY 1, 2
