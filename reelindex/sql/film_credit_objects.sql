-- Per film, its distinct {role, id, name} credits of known people.
WITH credits AS (
    SELECT DISTINCT c.film_work_id, c.role, c.person_id AS id, p.full_name AS name
    FROM person_film_work c JOIN person p ON p.id = c.person_id
)
SELECT f.id,
       coalesce((SELECT list({'role': c.role, 'id': c.id, 'name': c.name} ORDER BY c.id, c.role NULLS FIRST)
                 FROM credits c WHERE c.film_work_id = f.id), []) AS credits
FROM film_work f
