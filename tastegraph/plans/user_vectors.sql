WITH counted AS (SELECT user_id, artist_id, rating FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL)
SELECT user_id, list({'artist_id': artist_id, 'rating': rating} ORDER BY artist_id, rating) AS entries
FROM counted GROUP BY user_id
