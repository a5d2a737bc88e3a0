-- Per film, its distinct {id, name} genres.
WITH genres AS (
    SELECT DISTINCT l.film_work_id, g.id, g.name
    FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
)
SELECT f.id,
       coalesce((SELECT list({'id': g.id, 'name': g.name} ORDER BY g.id) FROM genres g WHERE g.film_work_id = f.id), []) AS genres
FROM film_work f
