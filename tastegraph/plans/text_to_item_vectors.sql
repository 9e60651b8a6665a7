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
  FROM parsed)
SELECT artist_id, CAST(artist_id AS VARCHAR) || ' ' || string_agg(CAST(user_id AS VARCHAR) || ',' || CAST(rating AS VARCHAR), chr(9) ORDER BY user_id, rating) AS line
FROM typed WHERE valid GROUP BY artist_id
