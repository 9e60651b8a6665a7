WITH kept AS (
  SELECT path, line_no, regexp_replace(line, '^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$', '', 'g') AS rec FROM rating_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n\f\x0B]*') AND NOT regexp_matches(line, '^[ \t\r\n\f\x0B]*#')),
split AS (SELECT path, line_no, rec, string_split(rec, chr(9)) AS f FROM kept),
parsed AS (
  SELECT path, line_no, rec, CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
              AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
              AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
         THEN true ELSE false END AS valid, f FROM split),
typed AS (
  SELECT path, line_no, valid,
         CASE WHEN valid THEN CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN valid THEN CAST(f[2] AS BIGINT) END AS artist_id,
         CASE WHEN valid THEN CAST(f[3] AS BIGINT) END AS rating
  FROM parsed),
counted AS (SELECT user_id, artist_id, rating FROM typed WHERE valid),
w AS (
  SELECT a.artist_id AS item_a, b.artist_id AS item_b, CAST(sum(CAST(floor((a.rating + b.rating) / 2.0) AS BIGINT)) AS BIGINT) AS weight
  FROM counted a JOIN counted b ON a.user_id = b.user_id GROUP BY a.artist_id, b.artist_id),
prof AS (SELECT user_id, artist_id, rating FROM profiles WHERE rating IS NOT NULL AND artist_id IS NOT NULL),
scores AS (
  SELECT w.item_b AS artist_id, CAST(sum(p.rating * w.weight) AS BIGINT) AS score
  FROM prof p JOIN w ON p.artist_id = w.item_a
  WHERE w.item_b NOT IN (SELECT artist_id FROM prof) GROUP BY w.item_b)
SELECT artist_id, score, CAST(row_number() OVER (ORDER BY score, artist_id) AS BIGINT) AS position FROM scores
