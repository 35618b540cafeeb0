-- Top ten edges per title with neighbour titles and list length.
SELECT anime_id, CAST(position AS INTEGER) AS position, recommended_anime_id, title, similarity_score,
       CAST(COUNT(*) OVER (PARTITION BY anime_id) AS INTEGER) AS count FROM (
    SELECT e.anime_id, e.recommended_anime_id, COALESCE(t.title, 'Anime #' || CAST(e.recommended_anime_id AS VARCHAR)) AS title,
           CAST(e.similarity_score AS DOUBLE) AS similarity_score,
           ROW_NUMBER() OVER (PARTITION BY e.anime_id ORDER BY e.similarity_score DESC, e.recommended_anime_id) AS position
    FROM published_similarity e LEFT JOIN anime_titles t ON e.recommended_anime_id = t.mal_id) WHERE position <= 10
