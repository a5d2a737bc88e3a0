-- Distinct people credited in each genre's films (exact counts).
SELECT g.id AS genre_id, g.name, CAST(count(DISTINCT c.person_id) AS DOUBLE) AS people
FROM genre g
JOIN genre_film_work l ON l.genre_id = g.id
JOIN film_work f ON f.id = l.film_work_id AND f.modified IS NOT NULL
JOIN person_film_work c ON c.film_work_id = f.id
WHERE c.person_id IN (SELECT id FROM person)
GROUP BY g.id, g.name
