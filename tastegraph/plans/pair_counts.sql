WITH counted AS (SELECT user_id, artist_id, rating FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL),
c AS (SELECT CAST(count(DISTINCT artist_id) AS BIGINT) AS n FROM counted)
SELECT n AS n_items, n * n AS n_grid, CAST(n * (n + 1) / 2 AS BIGINT) AS n_pairs FROM c
