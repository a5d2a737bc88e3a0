-- Already-synced films crediting a person changed since the person cursor.
WITH w AS (
    SELECT max(CASE WHEN key = 'movies_index_modified_filmwork' THEN watermark END) AS wf,
           max(CASE WHEN key = 'movies_index_modified_person' THEN watermark END) AS wp
    FROM sync_state
)
SELECT DISTINCT c.film_work_id AS film_id, c.person_id
FROM person_film_work c
JOIN person p ON p.id = c.person_id
JOIN film_work f ON f.id = c.film_work_id, w
WHERE p.modified IS NOT NULL AND (p.modified > w.wp OR w.wp IS NULL)
  AND f.modified IS NOT NULL AND f.modified <= w.wf
