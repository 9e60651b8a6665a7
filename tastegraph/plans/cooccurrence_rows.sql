WITH counted AS (SELECT user_id, artist_id, rating FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL),
w AS (
  SELECT a.artist_id AS item_a, b.artist_id AS item_b, CAST(sum(CAST(floor((a.rating + b.rating) / 2.0) AS BIGINT)) AS BIGINT) AS weight
  FROM counted a JOIN counted b ON a.user_id = b.user_id GROUP BY a.artist_id, b.artist_id)
SELECT item_a, list({'item_b': item_b, 'weight': weight} ORDER BY item_b) AS entries FROM w GROUP BY item_a
