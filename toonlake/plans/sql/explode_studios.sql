-- One row per studio element.
SELECT mal_id AS anime_id, s.mal_id AS studio_id, s.name AS studio_name, 'studio' AS role
FROM (SELECT mal_id, unnest(studios) AS s FROM anime_titles)
