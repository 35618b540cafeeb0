-- Gapless keys of distinct user ids in id order.
SELECT user_id, DENSE_RANK() OVER (ORDER BY user_id) AS user_key FROM (SELECT DISTINCT user_id FROM anime_ratings WHERE user_id IS NOT NULL)
