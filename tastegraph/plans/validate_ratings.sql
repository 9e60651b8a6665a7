SELECT user_id, artist_id, rating, rated_at,
       CASE WHEN artist_id IS NULL THEN 'null_artist'
            WHEN rating IS NULL THEN 'null_rating'
            WHEN rating < 0 OR rating > 100 THEN 'out_of_range' END AS reason
FROM ratings
