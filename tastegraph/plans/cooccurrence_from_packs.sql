WITH vals AS (
  SELECT pack_key, string_split(regexp_replace(value, '[ \t\r\n]+$', ''), ' ') AS pieces FROM rating_packs),
pieces AS (
  SELECT pack_key, unnest(range(1, len(pieces) + 1)) AS position, unnest(pieces) AS rec FROM vals),
parsed AS (
  SELECT pack_key, position, rec, string_split(rec, chr(9)) AS f FROM pieces WHERE rec <> ''),
typed AS (
  SELECT pack_key, position, CASE WHEN len(f) = 3 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
              AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
              AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
         THEN true ELSE false END AS valid, f FROM parsed),
unpacked AS (
  SELECT pack_key, position, valid,
         CASE WHEN valid THEN CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN valid THEN CAST(f[2] AS BIGINT) END AS artist_id,
         CASE WHEN valid THEN CAST(f[3] AS BIGINT) END AS rating
  FROM typed),
counted AS (SELECT user_id, artist_id, rating FROM unpacked WHERE valid),
w AS (
  SELECT a.artist_id AS item_a, b.artist_id AS item_b, CAST(sum(CAST(floor((a.rating + b.rating) / 2.0) AS BIGINT)) AS BIGINT) AS weight
  FROM counted a JOIN counted b ON a.user_id = b.user_id GROUP BY a.artist_id, b.artist_id)
SELECT item_a, item_b, weight FROM w
