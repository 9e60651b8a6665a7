SELECT user_id, artist_id, rating, rated_at FROM (SELECT user_id, artist_id, rating, rated_at, row_number() OVER (PARTITION BY user_id, artist_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL) WHERE rn = 1
