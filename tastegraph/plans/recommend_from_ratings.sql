WITH counted AS (SELECT user_id, artist_id, rating FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL),
prof AS (SELECT artist_id, rating FROM counted WHERE user_id IN (SELECT user_id FROM ratings WHERE rated_at = (SELECT max(rated_at) FROM ratings))),
w AS (
  SELECT a.artist_id AS item_a, b.artist_id AS item_b, sum(CAST(floor((a.rating + b.rating) / 2.0) AS BIGINT)) AS weight
  FROM counted a JOIN counted b ON a.user_id = b.user_id
  WHERE a.artist_id IN (SELECT artist_id FROM prof)
  GROUP BY a.artist_id, b.artist_id),
scores AS (
  SELECT w.item_b AS artist_id, CAST(sum(p.rating * w.weight) AS BIGINT) AS score
  FROM prof p JOIN w ON p.artist_id = w.item_a
  WHERE w.item_b NOT IN (SELECT artist_id FROM prof)
  GROUP BY w.item_b)
SELECT artist_id, score, CAST(row_number() OVER (ORDER BY score, artist_id) AS BIGINT) AS position FROM scores
