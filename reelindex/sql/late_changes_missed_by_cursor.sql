-- Feed rows a modified-cursor reader skips.
WITH feed AS (SELECT DISTINCT change_seq, id, modified FROM film_work_changes),
seen AS (
    SELECT *, max(modified) OVER (ORDER BY change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM feed
)
SELECT change_seq, id, modified,
       CASE WHEN modified IS NULL THEN 'no_modified' ELSE 'late' END AS reason
FROM seen
WHERE modified IS NULL OR modified <= prior
