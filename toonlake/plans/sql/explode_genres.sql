-- One row per genre element.
SELECT mal_id AS anime_id, g.mal_id AS genre_id, g.name AS genre_name, g.type AS genre_type
FROM (SELECT mal_id, unnest(genres) AS g FROM anime_titles)
