-- Each studio's lead over the mean score of its titles' release years.
WITH rated AS (
    SELECT mal_id, year, score, studios, AVG(CAST(score AS DECIMAL(10, 2))) OVER (PARTITION BY year) AS year_mean
    FROM anime_titles WHERE year IS NOT NULL AND score > 0
), links AS (
    SELECT DISTINCT mal_id, s.mal_id AS studio_id FROM (SELECT mal_id, unnest(studios) AS s FROM anime_titles) WHERE s.mal_id IS NOT NULL
), names AS (
    SELECT s.mal_id AS studio_id, MIN(s.name) AS studio_name, DENSE_RANK() OVER (ORDER BY s.mal_id) AS studio_key
    FROM (SELECT unnest(studios) AS s FROM anime_titles) WHERE s.mal_id IS NOT NULL GROUP BY 1
), leads AS (
    SELECT l.studio_id, CASE WHEN ABS(score - year_mean) < 1e-9 THEN 0 ELSE score - year_mean END AS lead,
           year > (SELECT MAX(year) FROM rated) - 10 AS recent
    FROM rated r JOIN links l ON l.mal_id = r.mal_id
), figures AS (
    SELECT studio_id, COUNT(*) AS rated_titles, AVG(lead) AS avg_lead, AVG(CASE WHEN lead > 0 THEN 1.0 ELSE 0.0 END) AS share_ahead,
           AVG(lead) FILTER (recent) AS recent_lead, AVG(lead) FILTER (NOT recent) AS earlier_lead
    FROM leads GROUP BY 1
)
SELECT n.studio_key, n.studio_name, f.rated_titles, ROUND(f.avg_lead, 9), f.share_ahead, ROUND(f.recent_lead, 9), ROUND(f.earlier_lead, 9),
       ROUND(f.recent_lead - f.earlier_lead, 9) AS lead_change
FROM figures f JOIN names n ON n.studio_id = f.studio_id
