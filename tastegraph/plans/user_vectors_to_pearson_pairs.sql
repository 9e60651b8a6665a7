WITH toks AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g'), '[ \t\r\n\f\x0B]+') AS t FROM user_vector_lines),
keyed AS (
  SELECT line_id, CASE WHEN regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS k, t[2:] AS cells
  FROM toks),
cellrows AS (
  SELECT line_id, k, unnest(range(1, len(cells) + 1)) AS position, unnest(cells) AS cell FROM keyed),
cellvals AS (
  SELECT line_id, k, position, string_split(cell, ',') AS kv FROM cellrows),
cellnums AS (
  SELECT line_id, k, position,
         CASE WHEN len(kv) = 2 AND regexp_full_match(kv[1], '[0-9]+') THEN TRY_CAST(kv[1] AS BIGINT) END AS c1,
         CASE WHEN len(kv) = 2 AND regexp_full_match(kv[2], '[0-9]+') THEN TRY_CAST(kv[2] AS BIGINT) END AS c2
  FROM cellvals),
bad AS (
  SELECT line_id FROM keyed WHERE k IS NULL OR len(cells) = 0
  UNION SELECT line_id FROM cellnums WHERE c1 IS NULL OR c2 IS NULL),
parsed AS (
  SELECT line_id, position, k AS user_id, c1 AS artist_id, c2 AS rating FROM cellnums
  WHERE line_id NOT IN (SELECT line_id FROM bad)),
cur AS (SELECT user_id, artist_id, max(rating) AS rating FROM parsed GROUP BY user_id, artist_id),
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
             UNION ALL SELECT item_b, item_a, similarity FROM sims)
SELECT item_a, item_b, similarity FROM sims
