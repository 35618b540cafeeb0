-- Headline figures of the dashboard.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
),
prior AS (
    SELECT SUM(CAST(ROUND(mal_score * 100) AS HUGEINT)) AS s, CAST(COUNT(*) AS HUGEINT) AS k
    FROM dim_anime WHERE mal_score > 0
), scorecard AS (
    SELECT d.anime_key, d.mal_id, d.title, d.type, d.mal_score, d.scored_by, d.popularity_rank, d.members, d.season,
           d.season_year,
           CASE WHEN d.mal_score IS NOT NULL THEN CAST((2 * (CAST(COALESCE(d.scored_by, 0) AS HUGEINT)
                    * CAST(ROUND(d.mal_score * 100) AS HUGEINT) * p.k + 1000 * p.s) * 10000
                    + 100 * p.k * (CAST(COALESCE(d.scored_by, 0) AS HUGEINT) + 1000))
                // (2 * 100 * p.k * (CAST(COALESCE(d.scored_by, 0) AS HUGEINT) + 1000)) AS DOUBLE) / 10000
           END AS bayesian_weighted_score
    FROM dim_anime d, prior p
),
clean AS (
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
dim_user AS (
    SELECT DENSE_RANK() OVER (ORDER BY user_key_hash) AS user_key, user_key_hash AS mal_user_id_hash,
           COUNT(*) AS rating_count,
           CAST((2 * SUM(CAST(score AS HUGEINT)) * 100 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_score_given,
           CASE WHEN COUNT(*) >= 100 THEN 'power' WHEN COUNT(*) >= 20 THEN 'active' ELSE 'casual' END AS user_segment
    FROM clean GROUP BY user_key_hash
),
fact_user_ratings AS (
    SELECT DENSE_RANK() OVER (ORDER BY u.user_key, d.anime_key) AS rating_sk, u.user_key, d.anime_key, c.score,
           c.watch_status, c.episodes_watched, TIMESTAMP '2027-01-01 00:00:00' AS loaded_at
    FROM clean c JOIN dim_user u ON c.user_key_hash = u.mal_user_id_hash JOIN dim_anime d ON c.anime_id = d.mal_id
)
SELECT COUNT(*) AS total_titles, AVG(mal_score) AS avg_mal_score, SUM(members) AS total_members,
       AVG(bayesian_weighted_score) AS avg_bayesian_score, (SELECT COUNT(*) FROM fact_user_ratings) AS total_ratings
FROM scorecard
