-- One statistics row per title and day, the latest fetch.
WITH stats AS (
    SELECT mal_id, snapshot_date, score, scored_by, rank, popularity, members, favorites, fetched_at
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY mal_id, snapshot_date
                                       ORDER BY fetched_at DESC, members DESC NULLS LAST, scored_by DESC NULLS LAST,
                                                rank DESC NULLS LAST, popularity DESC NULLS LAST, score DESC NULLS LAST,
                                                favorites DESC NULLS LAST) AS rn
          FROM stats_snapshots) WHERE rn = 1
)
SELECT * FROM stats
