-- The fifteen studio names with the most titles and their mean score.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c DESC, studio_name ASC NULLS LAST) AS INTEGER) AS position, studio_name, c AS count, avg_score
FROM (SELECT s.name AS studio_name, COUNT(*) AS c, AVG(score) AS avg_score
      FROM (SELECT score, unnest(studios) AS s FROM anime_titles) GROUP BY 1)
ORDER BY c DESC, studio_name ASC NULLS LAST LIMIT 15
