WITH counted AS (SELECT user_id, artist_id, rating FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL)
SELECT artist_id, list({'user_id': user_id, 'rating': rating} ORDER BY user_id, rating) AS entries
FROM counted GROUP BY artist_id
