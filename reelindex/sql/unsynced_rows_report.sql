-- Catalogue rows without a change timestamp.
SELECT 'film_work' AS entity, id FROM film_work WHERE modified IS NULL
UNION ALL SELECT 'person', id FROM person WHERE modified IS NULL
UNION ALL SELECT 'genre', id FROM genre WHERE modified IS NULL
