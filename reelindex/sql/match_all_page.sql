-- The first page of ten movies documents by id, with the total count.
WITH docs AS (SELECT id FROM film_work WHERE modified IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, (SELECT count(*) FROM docs) AS total
FROM docs ORDER BY id LIMIT 10
