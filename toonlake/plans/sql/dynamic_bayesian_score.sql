-- Bayesian score per format, prior over the whole catalogue.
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
)
SELECT type, COUNT(*) AS titles,
       CASE WHEN AVG(mal_score) IS NOT NULL THEN
           COALESCE(SUM(scored_by), 0) / (COALESCE(SUM(scored_by), 0) + 1000.0) * AVG(mal_score)
           + 1000.0 / (COALESCE(SUM(scored_by), 0) + 1000.0) * (SELECT AVG(mal_score) FROM scorecard) END AS dynamic_score
FROM scorecard GROUP BY type
