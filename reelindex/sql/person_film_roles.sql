-- Per (person, film) of the credit table, every role with repeats.
SELECT person_id, film_work_id, list(role ORDER BY role NULLS FIRST) AS roles
FROM person_film_work GROUP BY person_id, film_work_id
