-- Titles new or changed in rank or members against the latest snapshot.
WITH stats AS (
    SELECT mal_id, snapshot_date, score, scored_by, rank, popularity, members, favorites, fetched_at
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY mal_id, snapshot_date
                                       ORDER BY fetched_at DESC, members DESC NULLS LAST, scored_by DESC NULLS LAST,
                                                rank DESC NULLS LAST, popularity DESC NULLS LAST, score DESC NULLS LAST,
                                                favorites DESC NULLS LAST) AS rn
          FROM stats_snapshots) WHERE rn = 1
)
SELECT n.mal_id, CASE WHEN t.mal_id IS NULL THEN 'new' ELSE 'changed' END AS change, t.rank AS old_rank, n.rank AS new_rank,
       t.members AS old_members, n.members AS new_members
FROM (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY mal_id ORDER BY snapshot_date DESC) AS rn FROM stats) WHERE rn = 1) n
LEFT JOIN anime_titles t ON n.mal_id = t.mal_id
WHERE t.mal_id IS NULL OR t.rank IS DISTINCT FROM n.rank OR t.members IS DISTINCT FROM n.members
