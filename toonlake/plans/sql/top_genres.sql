-- The fifteen genre names on the most title lists.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c DESC, genre_name ASC NULLS LAST) AS INTEGER) AS position, genre_name, c AS count
FROM (SELECT g.name AS genre_name, COUNT(*) AS c FROM (SELECT unnest(genres) AS g FROM anime_titles) GROUP BY 1)
ORDER BY c DESC, genre_name ASC NULLS LAST LIMIT 15
