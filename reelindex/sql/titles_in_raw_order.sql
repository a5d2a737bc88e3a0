-- All movies documents ordered by raw title (code points, nulls last), then id.
SELECT row_number() OVER (ORDER BY title COLLATE "C" NULLS LAST, id) AS position, id, title
FROM film_work WHERE modified IS NOT NULL
