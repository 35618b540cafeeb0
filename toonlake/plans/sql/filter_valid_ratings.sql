-- Rating rows with both ids and a rating from 1 to 10.
SELECT * FROM anime_ratings WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND rating BETWEEN 1 AND 10
