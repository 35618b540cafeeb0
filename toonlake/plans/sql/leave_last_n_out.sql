-- Each user's two most recent ratings held out as test.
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
)
SELECT * FROM split
