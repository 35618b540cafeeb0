WITH known AS (
    SELECT * FROM stats_snapshots WHERE members IS NOT NULL
),
months AS (
    SELECT UNNEST(GENERATE_SERIES(
        DATE_TRUNC('month', MIN(snapshot_date)), DATE_TRUNC('month', MAX(snapshot_date)), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM known
),
standings AS (
    SELECT m.month, k.mal_id, k.members, k.score
    FROM months AS m
    JOIN known AS k ON k.snapshot_date < m.month + INTERVAL 1 MONTH
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY m.month, k.mal_id
        ORDER BY k.snapshot_date DESC, k.fetched_at DESC NULLS LAST, k.members DESC, k.score DESC NULLS LAST
    ) = 1
),
elements AS (
    SELECT mal_id, UNNEST(genres) AS genre FROM anime_titles
),
title_genres AS (
    SELECT DISTINCT mal_id, genre.name AS genre_name FROM elements WHERE genre.name IS NOT NULL
)
SELECT
    g.genre_name, n.month, COUNT(*) AS titles, SUM(n.members)::BIGINT AS total_members,
    SUM(n.members - p.members)::BIGINT AS members_gained, AVG(n.score) AS avg_score
FROM standings AS n
JOIN title_genres AS g USING (mal_id)
LEFT JOIN standings AS p ON p.mal_id = n.mal_id AND p.month = n.month - INTERVAL 1 MONTH
GROUP BY g.genre_name, n.month
