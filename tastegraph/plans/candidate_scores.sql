WITH ml AS (
  SELECT line_id, string_split(regexp_replace(line, '[ \t\r\n\f\x0B]+$', ''), chr(9)) AS f FROM matrix_lines),
mk AS (
  SELECT line_id, f, CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS item_a
  FROM ml),
mc AS (
  SELECT line_id, item_a, unnest(range(1, len(f))) AS position, unnest(f[2:]) AS cell FROM mk),
mp AS (
  SELECT line_id, item_a, position, string_split(cell, ',') AS kv FROM mc),
mv AS (
  SELECT line_id, item_a, position,
         CASE WHEN len(kv) = 2 AND regexp_full_match(kv[1], '[0-9]+') THEN TRY_CAST(kv[1] AS BIGINT) END AS item_b,
         CASE WHEN len(kv) = 2 AND regexp_full_match(kv[2], '[0-9]+') THEN TRY_CAST(kv[2] AS BIGINT) END AS weight
  FROM mp),
bad_lines AS (
  SELECT line_id FROM mk WHERE item_a IS NULL
  UNION SELECT line_id FROM mv WHERE item_b IS NULL OR weight IS NULL),
good_lines AS (SELECT line_id, item_a FROM mk WHERE line_id NOT IN (SELECT line_id FROM bad_lines)),
latest AS (SELECT item_a, max(line_id) AS line_id FROM good_lines GROUP BY item_a),
cells AS (
  SELECT mv.item_a, mv.position, mv.item_b, mv.weight FROM mv
  JOIN latest ON mv.line_id = latest.line_id),
prof AS (SELECT user_id, artist_id, rating FROM profiles WHERE rating IS NOT NULL AND artist_id IS NOT NULL)
SELECT c.item_b AS item_id, CAST(sum(p.rating * c.weight) AS BIGINT) AS score
FROM prof p JOIN cells c ON p.artist_id = c.item_a GROUP BY c.item_b
