-- Genres changed since the genre cursor.
WITH w AS (SELECT max(CASE WHEN key = 'genre_index_modified' THEN watermark END) AS wg FROM sync_state)
SELECT id, name FROM genre, w WHERE modified IS NOT NULL AND (modified > w.wg OR w.wg IS NULL)
