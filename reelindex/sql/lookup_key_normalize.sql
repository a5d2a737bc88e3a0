-- Logged id lookups as canonical UUIDs, and whether each names a document.
WITH rows AS (
    SELECT query_id,
           CASE WHEN regexp_full_match(lower(trim(query_text, ' ' || chr(9) || chr(10) || chr(13))),
                                       '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                THEN lower(trim(query_text, ' ' || chr(9) || chr(10) || chr(13))) END AS canonical
    FROM search_log WHERE kind = 'id_lookup'
)
SELECT query_id, canonical,
       coalesce(canonical IN (SELECT id FROM film_work WHERE modified IS NOT NULL), false) AS found
FROM rows
