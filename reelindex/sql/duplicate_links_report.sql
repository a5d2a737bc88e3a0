-- Link rows stored two or more times.
SELECT 'person_film_work' AS link_table, film_work_id, person_id AS ref_id, role, count(*) AS copies
FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(*) >= 2
UNION ALL
SELECT 'genre_film_work', film_work_id, genre_id, NULL, count(*)
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) >= 2
