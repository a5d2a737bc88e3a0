-- Films the next movies sync rebuilds, and why.
WITH w AS (
    SELECT max(CASE WHEN key = 'movies_index_modified_filmwork' THEN watermark END) AS wf,
           max(CASE WHEN key = 'movies_index_modified_person' THEN watermark END) AS wp,
           max(CASE WHEN key = 'movies_index_modified_genre' THEN watermark END) AS wg
    FROM sync_state
),
films AS (
    SELECT f.id, f.modified > w.wf OR w.wf IS NULL AS direct, f.modified <= w.wf AS synced
    FROM film_work f, w WHERE f.modified IS NOT NULL
),
by_person AS (
    SELECT DISTINCT c.film_work_id AS id FROM person_film_work c JOIN person p ON p.id = c.person_id, w
    WHERE p.modified IS NOT NULL AND (p.modified > w.wp OR w.wp IS NULL)
),
by_genre AS (
    SELECT DISTINCT l.film_work_id AS id FROM genre_film_work l JOIN genre g ON g.id = l.genre_id, w
    WHERE g.modified IS NOT NULL AND (g.modified > w.wg OR w.wg IS NULL)
)
SELECT id, direct,
       coalesce(synced, false) AND id IN (SELECT id FROM by_person) AS by_person,
       coalesce(synced, false) AND id IN (SELECT id FROM by_genre) AS by_genre
FROM films
WHERE direct OR (coalesce(synced, false) AND (id IN (SELECT id FROM by_person) OR id IN (SELECT id FROM by_genre)))
