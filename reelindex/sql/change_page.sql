-- The first keyset page of the 100 oldest people changed after the person cursor.
WITH w AS (SELECT max(CASE WHEN key = 'movies_index_modified_person' THEN watermark END) AS wp FROM sync_state)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY modified, id) AS INTEGER) AS position, id, modified
    FROM person, w WHERE modified IS NOT NULL AND (modified > w.wp OR w.wp IS NULL)
) WHERE position <= 100
