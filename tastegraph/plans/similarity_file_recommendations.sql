WITH stripped AS (SELECT line_id, regexp_replace(line, '[ \t\r\n\f\x0B]+$', '') AS s FROM artist_vector_lines),
keyed AS (
  SELECT line_id,
         CASE WHEN strpos(s, ' ') > 0 AND regexp_full_match(split_part(s, ' ', 1), '[0-9]+')
              THEN TRY_CAST(split_part(s, ' ', 1) AS BIGINT) END AS k,
         CASE WHEN strpos(s, ' ') > 0 THEN string_split(substr(s, strpos(s, ' ') + 1), chr(9))
              ELSE [] END AS cells
  FROM stripped),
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
  SELECT line_id, position, k AS artist_id, c1 AS user_id, c2 AS rating FROM cellnums
  WHERE line_id NOT IN (SELECT line_id FROM bad)),
cur AS (
  SELECT user_id, artist_id, rating FROM (
    SELECT user_id, artist_id, rating,
           row_number() OVER (PARTITION BY artist_id, user_id ORDER BY line_id DESC, position DESC) AS rn
    FROM parsed) WHERE rn = 1),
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
items AS (SELECT DISTINCT artist_id FROM cur),
diag AS (
  SELECT artist_id AS item_a, artist_id AS item_b,
         CASE WHEN count(*) > 1 AND min(rating) < max(rating) THEN 1.0 ELSE 0.0 END AS similarity
  FROM cur GROUP BY artist_id),
defined AS (SELECT * FROM sims UNION ALL SELECT * FROM diag),
allp AS (
SELECT a.artist_id AS item_a, b.artist_id AS item_b, coalesce(d.similarity, 0.0) AS similarity
FROM items a JOIN items b ON CAST(a.artist_id AS VARCHAR) <= CAST(b.artist_id AS VARCHAR)
LEFT JOIN defined d ON d.item_a = least(a.artist_id, b.artist_id) AND d.item_b = greatest(a.artist_id, b.artist_id)),
mirrored_all AS (
  SELECT item_a, item_b, similarity FROM allp
  UNION ALL SELECT item_b, item_a, similarity FROM allp WHERE item_a <> item_b),
prof AS (SELECT user_id, artist_id, rating FROM profiles WHERE rating IS NOT NULL AND artist_id IS NOT NULL)
SELECT m.item_b AS artist_id, sum(p.rating * m.similarity) AS score
FROM prof p JOIN mirrored_all m ON p.artist_id = m.item_a
WHERE m.item_b NOT IN (SELECT artist_id FROM prof)
GROUP BY m.item_b
