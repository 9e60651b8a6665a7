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
  WHERE line_id NOT IN (SELECT line_id FROM bad))
SELECT line_id, CAST(position AS BIGINT) AS position, user_id, artist_id, rating FROM parsed
