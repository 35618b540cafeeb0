-- One current, valid, pseudonymised rating per user and title.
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
)
SELECT * EXCLUDE (updated_at) FROM clean
