-- The film table after applying the edit feed, last version wins.
WITH versions AS (
    SELECT id, title, description, rating, modified, 0 AS is_change, NULL::BIGINT AS seq FROM film_work
    UNION ALL
    SELECT DISTINCT id, title, description, rating, modified, 1, change_seq FROM film_work_changes
    WHERE modified IS NOT NULL
)
SELECT id, title, description, rating, modified FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified IS NOT NULL DESC, modified DESC NULLS LAST,
                                 is_change DESC, seq DESC NULLS LAST) AS rn
    FROM versions
) WHERE rn = 1
