-- One person document per person with a change timestamp, with filmography.
WITH roles AS (
    SELECT person_id, film_work_id, list(role ORDER BY role NULLS FIRST) AS role
    FROM person_film_work GROUP BY person_id, film_work_id
)
SELECT p.id, p.full_name,
       coalesce((SELECT list({'id': r.film_work_id, 'role': r.role} ORDER BY r.film_work_id)
                 FROM roles r WHERE r.person_id = p.id), []) AS films
FROM person p
WHERE p.modified IS NOT NULL
