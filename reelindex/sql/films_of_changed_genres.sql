-- Already-synced films linked to a genre changed since the genre cursor.
WITH w AS (
    SELECT max(CASE WHEN key = 'movies_index_modified_filmwork' THEN watermark END) AS wf,
           max(CASE WHEN key = 'movies_index_modified_genre' THEN watermark END) AS wg
    FROM sync_state
)
SELECT DISTINCT l.film_work_id AS film_id, l.genre_id
FROM genre_film_work l
JOIN genre g ON g.id = l.genre_id
JOIN film_work f ON f.id = l.film_work_id, w
WHERE g.modified IS NOT NULL AND (g.modified > w.wg OR w.wg IS NULL)
  AND f.modified IS NOT NULL AND f.modified <= w.wf
