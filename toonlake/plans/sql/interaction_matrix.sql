-- User x title matrix of summed valid ratings, 0-based indices.
SELECT user_id, anime_id, CAST(DENSE_RANK() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx,
       CAST(DENSE_RANK() OVER (ORDER BY anime_id) - 1 AS INTEGER) AS item_idx, CAST(SUM(rating) AS DOUBLE) AS value
FROM anime_ratings WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating BETWEEN 1 AND 10 GROUP BY 1, 2
