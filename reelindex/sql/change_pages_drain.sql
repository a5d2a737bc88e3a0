-- Every changed person with its keyset page (of 100) and position.
WITH w AS (SELECT max(CASE WHEN key = 'movies_index_modified_person' THEN watermark END) AS wp FROM sync_state),
ranked AS (
    SELECT row_number() OVER (ORDER BY modified, id) AS r, id, modified
    FROM person, w WHERE modified IS NOT NULL AND (modified > w.wp OR w.wp IS NULL)
)
SELECT CAST((r - 1) // 100 + 1 AS INTEGER) AS page, CAST((r - 1) % 100 + 1 AS INTEGER) AS position, id, modified
FROM ranked
