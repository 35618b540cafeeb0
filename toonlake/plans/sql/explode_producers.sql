-- One row per producer element.
SELECT mal_id AS anime_id, s.mal_id AS studio_id, s.name AS studio_name, 'producer' AS role
FROM (SELECT mal_id, unnest(producers) AS s FROM anime_titles)
