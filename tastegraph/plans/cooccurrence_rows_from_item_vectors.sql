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
counted AS (SELECT user_id, artist_id, rating FROM parsed),
w AS (
  SELECT a.artist_id AS item_a, b.artist_id AS item_b, CAST(sum(CAST(floor((a.rating + b.rating) / 2.0) AS BIGINT)) AS BIGINT) AS weight
  FROM counted a JOIN counted b ON a.user_id = b.user_id GROUP BY a.artist_id, b.artist_id)
SELECT item_a, CAST(item_a AS VARCHAR) || chr(9) || string_agg(CAST(item_b AS VARCHAR) || ',' || CAST(weight AS VARCHAR), chr(9) ORDER BY item_b) AS line
FROM w GROUP BY item_a
