-- Entity rows changed since their index's cursor, numbered in change order.
WITH w AS (
    SELECT max(CASE WHEN key = 'movies_index_modified_filmwork' THEN watermark END) AS wf,
           max(CASE WHEN key = 'person_index_modified' THEN watermark END) AS wp,
           max(CASE WHEN key = 'genre_index_modified' THEN watermark END) AS wg
    FROM sync_state
),
rows AS (
    SELECT 'film_work' AS entity, id, modified FROM film_work, w
    WHERE modified IS NOT NULL AND (modified > w.wf OR w.wf IS NULL)
    UNION ALL
    SELECT 'person', id, modified FROM person, w
    WHERE modified IS NOT NULL AND (modified > w.wp OR w.wp IS NULL)
    UNION ALL
    SELECT 'genre', id, modified FROM genre, w
    WHERE modified IS NOT NULL AND (modified > w.wg OR w.wg IS NULL)
)
SELECT entity, id, modified, row_number() OVER (PARTITION BY entity ORDER BY modified, id) AS seq
FROM rows
