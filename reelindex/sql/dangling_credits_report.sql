-- Credit rows naming a person or film missing from the catalogue.
SELECT film_work_id, person_id, role,
       CASE WHEN NOT p_known AND NOT f_known THEN 'both'
            WHEN NOT p_known THEN 'unknown_person' ELSE 'unknown_film' END AS problem,
       count(*) AS rows
FROM (
    SELECT c.*, c.person_id IN (SELECT id FROM person) AS p_known,
           c.film_work_id IN (SELECT id FROM film_work) AS f_known
    FROM person_film_work c
)
WHERE NOT p_known OR NOT f_known
GROUP BY ALL
