WITH counted AS (SELECT user_id, artist_id, rating FROM ratings WHERE artist_id IS NOT NULL AND rating IS NOT NULL)
SELECT a.user_id, a.artist_id AS item_a, b.artist_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM counted a JOIN counted b ON a.user_id = b.user_id
