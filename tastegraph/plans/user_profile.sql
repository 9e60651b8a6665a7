SELECT artist_id, rating FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings WHERE rated_at = (SELECT max(rated_at) FROM ratings)) AND artist_id IS NOT NULL AND rating IS NOT NULL
