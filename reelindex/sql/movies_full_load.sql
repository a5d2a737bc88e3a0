-- One movies document per film with a change timestamp.
WITH credits AS (
    SELECT DISTINCT c.film_work_id, c.role, c.person_id AS id, p.full_name AS name
    FROM person_film_work c JOIN person p ON p.id = c.person_id
),
genres AS (
    SELECT DISTINCT l.film_work_id, g.id, g.name
    FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
)
SELECT f.id, f.rating AS imdb_rating,
       coalesce((SELECT list({'id': g.id, 'name': g.name} ORDER BY g.id) FROM genres g WHERE g.film_work_id = f.id), []) AS genre,
       f.title, f.description,
       coalesce((SELECT list(c.name ORDER BY c.id) FROM credits c WHERE c.film_work_id = f.id AND c.role = 'director'), []) AS director,
       coalesce((SELECT list(c.name ORDER BY c.id) FROM credits c WHERE c.film_work_id = f.id AND c.role = 'actor'), []) AS actors_names,
       coalesce((SELECT list(c.name ORDER BY c.id) FROM credits c WHERE c.film_work_id = f.id AND c.role = 'writer'), []) AS writers_names,
       coalesce((SELECT list({'id': c.id, 'name': c.name} ORDER BY c.id) FROM credits c WHERE c.film_work_id = f.id AND c.role = 'actor'), []) AS actors,
       coalesce((SELECT list({'id': c.id, 'name': c.name} ORDER BY c.id) FROM credits c WHERE c.film_work_id = f.id AND c.role = 'writer'), []) AS writers
FROM film_work f
WHERE f.modified IS NOT NULL
