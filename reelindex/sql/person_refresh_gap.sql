-- Synced people credited in films changed after the film cursor.
WITH w AS (
    SELECT max(CASE WHEN key = 'movies_index_modified_filmwork' THEN watermark END) AS wf,
           max(CASE WHEN key = 'person_index_modified' THEN watermark END) AS wp
    FROM sync_state
)
SELECT p.id, count(DISTINCT f.id) AS films
FROM person p JOIN person_film_work c ON c.person_id = p.id JOIN film_work f ON f.id = c.film_work_id, w
WHERE p.modified IS NOT NULL AND p.modified <= w.wp
  AND f.modified IS NOT NULL AND (f.modified > w.wf OR w.wf IS NULL)
GROUP BY p.id
