WITH cur AS (SELECT user_id, artist_id, rating, rated_at FROM (SELECT user_id, artist_id, rating, rated_at, row_number() OVER (PARTITION BY user_id, artist_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL) WHERE rn = 1),
pairs AS (
  SELECT a.user_id, a.artist_id AS item_a, b.artist_id AS item_b, a.rating AS x, b.rating AS y
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.artist_id < b.artist_id)
SELECT user_id, item_a, item_b, x AS rating_a, y AS rating_b FROM pairs
