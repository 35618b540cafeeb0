-- Bayesian-weighted score per title, exact: (v*r*k + m*S) / (100*k*(v+m)) rounded half-up to 4 dp,
-- r the score in hundredths, S and k the sum and count of scores above 0, m = 1000.
WITH prior AS (
    SELECT SUM(CAST(ROUND(score * 100) AS HUGEINT)) AS s, CAST(COUNT(*) AS HUGEINT) AS k
    FROM anime_titles WHERE score > 0
), parts AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, t.*,
           CAST(COALESCE(scored_by, 0) AS HUGEINT) * CAST(ROUND(score * 100) AS HUGEINT) * prior.k + 1000 * prior.s AS num,
           100 * prior.k * (CAST(COALESCE(scored_by, 0) AS HUGEINT) + 1000) AS den
    FROM anime_titles t, prior
)
SELECT anime_key, mal_id, title, type, score AS mal_score, scored_by, popularity AS popularity_rank, members,
       season, year AS season_year,
       CASE WHEN score IS NOT NULL THEN CAST((2 * num * 10000 + den) // (2 * den) AS DOUBLE) / 10000 END
           AS bayesian_weighted_score
FROM parts
