-- Catalogue coverage and novelty of the baseline lists.
WITH clean AS (
    SELECT user_id AS raw_user_id, sha256(CAST(user_id AS VARCHAR)) AS user_key_hash, anime_id, rating AS score,
           watch_status, episodes_watched, updated_at
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, anime_id
                                     ORDER BY updated_at DESC NULLS LAST, rating DESC, watch_status ASC NULLS LAST,
                                              episodes_watched DESC NULLS LAST) AS rn
        FROM anime_ratings
        WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating BETWEEN 1 AND 10
    ) WHERE rn = 1
),
split AS (
    SELECT c.raw_user_id AS user_id, c.anime_id, c.score, c.updated_at,
           CASE WHEN t.n > 2 AND c.rn <= 2 THEN 'test' ELSE 'train' END AS split
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY raw_user_id ORDER BY updated_at DESC NULLS LAST, anime_id DESC) AS rn
          FROM clean) c
    JOIN (SELECT raw_user_id, COUNT(*) AS n FROM clean GROUP BY raw_user_id) t ON c.raw_user_id = t.raw_user_id
),
pop AS (
    SELECT anime_id, COUNT(*) AS p FROM split WHERE split = 'train' GROUP BY anime_id
), test_users AS (
    SELECT DISTINCT user_id FROM split WHERE split = 'test'
), baseline AS (
    SELECT user_id, CAST(position AS INTEGER) AS position, anime_id FROM (
        SELECT u.user_id, p.anime_id, ROW_NUMBER() OVER (PARTITION BY u.user_id ORDER BY p.p DESC, p.anime_id) AS position
        FROM test_users u CROSS JOIN pop p
        WHERE NOT EXISTS (SELECT 1 FROM split s WHERE s.split = 'train' AND s.user_id = u.user_id AND s.anime_id = p.anime_id)
    ) WHERE position <= 10
)
SELECT COUNT(DISTINCT b.anime_id) / CAST((SELECT COUNT(*) FROM anime_titles) AS DOUBLE) AS coverage,
       AVG(CASE WHEN r.u > 0 THEN -log2(r.u / CAST((SELECT COUNT(DISTINCT user_id) FROM split WHERE split = 'train') AS DOUBLE)) END) AS novelty,
       COUNT(*) AS recommendations
FROM baseline b LEFT JOIN (SELECT anime_id, COUNT(DISTINCT user_id) AS u FROM split WHERE split = 'train' GROUP BY 1) r
ON b.anime_id = r.anime_id
