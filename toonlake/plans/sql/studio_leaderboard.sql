-- All-time figures per studio from its distinct titles.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
),
seen_studios AS (
    SELECT DISTINCT s.mal_id AS mal_studio_id, s.name AS studio_name
    FROM (SELECT unnest(studios) AS s FROM anime_titles) WHERE s.mal_id IS NOT NULL
), dim_studio AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_studio_id) AS studio_key, mal_studio_id, studio_name FROM seen_studios
),
studio_elements AS (
    SELECT anime_key, s.mal_id AS studio_id FROM (SELECT anime_key, unnest(studios) AS s FROM dim_anime)
    WHERE s.mal_id IS NOT NULL
), bridge_anime_studio AS (
    SELECT e.anime_key, ds.studio_key, 'studio' AS role
    FROM studio_elements e JOIN dim_studio ds ON e.studio_id = ds.mal_studio_id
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
SELECT t.studio_key, n.studio_name, COUNT(*) AS total_titles, CAST((2 * SUM(CAST(ROUND(s.mal_score * 100) AS HUGEINT)) + COUNT(s.mal_score)) // (2 * COUNT(s.mal_score)) AS DOUBLE) / 100 AS avg_mal_score,
       CAST((2 * SUM(CAST(ROUND(s.bayesian_weighted_score * 10000) AS HUGEINT)) + 100 * COUNT(s.bayesian_weighted_score)) // (200 * COUNT(s.bayesian_weighted_score)) AS DOUBLE) / 100 AS avg_weighted_score, SUM(s.members) AS total_members
FROM (SELECT DISTINCT studio_key, anime_key FROM bridge_anime_studio) t JOIN scorecard s ON t.anime_key = s.anime_key
JOIN (SELECT studio_key, MIN(studio_name) AS studio_name FROM dim_studio GROUP BY 1) n ON t.studio_key = n.studio_key
GROUP BY 1, 2
