WITH seasonal AS (
    SELECT year AS season_year, season, mal_id, title, score AS mal_score, members
    FROM anime_titles
    WHERE year IS NOT NULL AND season IS NOT NULL
),
seasons AS (
    SELECT season_year, season, COUNT(*) FILTER (WHERE mal_score >= 7.8) AS strong_titles, SUM(members) AS audience
    FROM seasonal
    GROUP BY season_year, season
)
SELECT
    t.season_year, t.season, t.mal_id, t.title, t.mal_score, t.members, s.strong_titles,
    t.members / NULLIF(s.audience, 0) AS audience_share,
    CASE WHEN t.members IS NOT NULL THEN 1 + (
        SELECT COUNT(*) FROM seasonal AS o
        WHERE o.season_year = t.season_year AND o.season = t.season AND o.members > t.members
    ) END AS audience_rank
FROM seasonal AS t
JOIN seasons AS s USING (season_year, season)
WHERE t.mal_score >= 7.8
