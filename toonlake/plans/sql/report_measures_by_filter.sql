-- All report measures for every choice of genre, format and release year.
WITH dim_anime AS (
    SELECT DENSE_RANK() OVER (ORDER BY mal_id) AS anime_key, mal_id, title, title_english, title_japanese, type, source,
           episodes, duration AS duration_minutes, status, score AS mal_score, scored_by, rank,
           popularity AS popularity_rank, members, favorites, synopsis, season, year AS season_year,
           TIMESTAMP '2027-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current,
           genres, studios
    FROM anime_titles
),
seen_genres AS (
    SELECT DISTINCT g.mal_id AS genre_id, g.name AS genre_name, g.type AS genre_type
    FROM (SELECT unnest(genres) AS g FROM anime_titles) WHERE g.mal_id IS NOT NULL
), dim_genre AS (
    SELECT DENSE_RANK() OVER (ORDER BY s.genre_id) AS genre_key, s.genre_id AS mal_genre_id, s.genre_name,
           COALESCE(s.genre_type, 'genre') AS genre_type, COALESCE(m.parent_category, 'General') AS parent_category
    FROM seen_genres s LEFT JOIN genre_mapping m ON s.genre_id = m.genre_id
),
genre_elements AS (
    SELECT anime_key, g.mal_id AS genre_id FROM (SELECT anime_key, unnest(genres) AS g FROM dim_anime)
    WHERE g.mal_id IS NOT NULL
), bridge_anime_genre AS (
    SELECT e.anime_key, dg.genre_key,
           ROW_NUMBER() OVER (PARTITION BY e.anime_key ORDER BY dg.genre_key) = 1 AS is_primary_genre
    FROM genre_elements e JOIN dim_genre dg ON e.genre_id = dg.mal_genre_id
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
), links AS (
    SELECT DISTINCT b.anime_key, g.genre_name FROM bridge_anime_genre b JOIN dim_genre g ON b.genre_key = g.genre_key
), choices AS (
    SELECT FALSE AS by_genre, GROUPING(type) = 0 AS by_type, GROUPING(season_year) = 0 AS by_year, NULL AS genre_name, type, season_year,
           COUNT(*) AS titles, COALESCE(SUM(members), 0) AS total_members, CAST(SUM(CAST(ROUND(mal_score * 100) AS HUGEINT)) AS DOUBLE) / COUNT(mal_score) / 100 AS avg_score,
           CAST(SUM(CAST(ROUND(bayesian_weighted_score * 10000) AS HUGEINT)) AS DOUBLE) / COUNT(bayesian_weighted_score) / 10000 AS avg_bayesian, COALESCE(SUM(scored_by), 0) AS votes,
           COUNT(*) FILTER (anime_key IN (SELECT anime_key FROM links)) AS with_genre
    FROM scorecard GROUP BY GROUPING SETS ((type, season_year), (type), (season_year), ())
    UNION ALL
    SELECT TRUE, GROUPING(type) = 0, GROUPING(season_year) = 0, genre_name, type, season_year,
           COUNT(*), COALESCE(SUM(members), 0), CAST(SUM(CAST(ROUND(mal_score * 100) AS HUGEINT)) AS DOUBLE) / COUNT(mal_score) / 100,
           CAST(SUM(CAST(ROUND(bayesian_weighted_score * 10000) AS HUGEINT)) AS DOUBLE) / COUNT(bayesian_weighted_score) / 10000,
           COALESCE(SUM(scored_by), 0), NULL
    FROM scorecard JOIN links USING (anime_key)
    GROUP BY GROUPING SETS ((genre_name, type, season_year), (genre_name, type), (genre_name, season_year), (genre_name))
)
SELECT c.by_genre, c.by_type, c.by_year, c.genre_name, c.type, c.season_year, c.titles, c.total_members, c.avg_score, c.avg_bayesian,
       c.votes / (c.votes + 1000.0) * c.avg_score + 1000.0 / (c.votes + 1000.0) * (SELECT AVG(mal_score) FROM scorecard) AS dynamic_score,
       CASE WHEN c.avg_score > 0 THEN c.total_members / c.avg_score ELSE 0 END AS popularity_ratio,
       CASE WHEN c.season_year IS NOT NULL THEN COALESCE((c.titles - p.titles) / CAST(p.titles AS DOUBLE), 0) END AS growth,
       CASE WHEN c.by_genre THEN c.titles / CAST(w.with_genre AS DOUBLE) END AS genre_share
FROM choices c
LEFT JOIN choices p ON p.by_year AND c.by_year AND p.season_year = c.season_year - 1 AND p.by_genre = c.by_genre AND p.by_type = c.by_type
     AND p.genre_name IS NOT DISTINCT FROM c.genre_name AND p.type IS NOT DISTINCT FROM c.type
LEFT JOIN choices w ON NOT w.by_genre AND w.by_type = c.by_type AND w.by_year = c.by_year
     AND w.type IS NOT DISTINCT FROM c.type AND w.season_year IS NOT DISTINCT FROM c.season_year
WHERE c.titles > 0
