-- The ten highest Bayesian scores, ties by id.
WITH prior AS (
    SELECT SUM(CAST(ROUND(score * 100) AS HUGEINT)) AS s, CAST(COUNT(*) AS HUGEINT) AS k
    FROM anime_titles WHERE score > 0
), parts AS (
    SELECT t.mal_id, t.title, t.score,
           CAST(COALESCE(scored_by, 0) AS HUGEINT) * CAST(ROUND(score * 100) AS HUGEINT) * prior.k + 1000 * prior.s AS num,
           100 * prior.k * (CAST(COALESCE(scored_by, 0) AS HUGEINT) + 1000) AS den
    FROM anime_titles t, prior
), scored AS (
    SELECT mal_id, title, CAST((2 * num * 10000 + den) // (2 * den) AS DOUBLE) / 10000 AS bayesian_weighted_score
    FROM parts WHERE score IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY bayesian_weighted_score DESC, mal_id) AS INTEGER) AS position,
       mal_id, title, bayesian_weighted_score
FROM scored
ORDER BY bayesian_weighted_score DESC, mal_id
LIMIT 10
