WITH cur AS (SELECT user_id, artist_id, rating, rated_at FROM (SELECT user_id, artist_id, rating, rated_at, row_number() OVER (PARTITION BY user_id, artist_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL) WHERE rn = 1),
pairs AS (
  SELECT a.user_id, a.artist_id AS item_a, b.artist_id AS item_b, a.rating AS x, b.rating AS y
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.artist_id < b.artist_id),
means AS (SELECT item_a, item_b, avg(x) AS mx, avg(y) AS my FROM pairs GROUP BY item_a, item_b),
moments AS (
  SELECT p.item_a, p.item_b, sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx,
         sum((y - my) * (y - my)) AS syy
  FROM pairs p JOIN means m ON p.item_a = m.item_a AND p.item_b = m.item_b GROUP BY p.item_a, p.item_b),
sims AS (
  SELECT item_a, item_b,
         CASE WHEN sxx = 0 OR syy = 0 THEN 0.0
              ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS similarity
  FROM moments),
mirrored AS (SELECT item_a, item_b, similarity FROM sims
             UNION ALL SELECT item_b, item_a, similarity FROM sims),
gaps AS (
  SELECT *, CASE WHEN lag(similarity) OVER (PARTITION BY item_a ORDER BY similarity DESC) - similarity <= 1e-12 THEN 0 ELSE 1 END AS starts
  FROM mirrored),
ties AS (SELECT *, sum(starts) OVER (PARTITION BY item_a ORDER BY similarity DESC) AS tie FROM gaps),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY tie, item_b) AS rank FROM ties)
SELECT item_a, CAST(rank AS BIGINT) AS rank, item_b, similarity FROM ranked WHERE rank <= 20
