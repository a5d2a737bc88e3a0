-- The five cursors after one cycle.
WITH keys(key, source) AS (
    VALUES ('movies_index_modified_filmwork', 'film_work'), ('movies_index_modified_person', 'person'),
           ('movies_index_modified_genre', 'genre'), ('person_index_modified', 'person'),
           ('genre_index_modified', 'genre')
),
stored AS (
    SELECT k.key, k.source, s.watermark FROM keys k LEFT JOIN sync_state s ON s.key = k.key
),
rows AS (
    SELECT 'film_work' AS source, modified FROM film_work
    UNION ALL SELECT 'person', modified FROM person
    UNION ALL SELECT 'genre', modified FROM genre
)
SELECT st.key,
       coalesce((SELECT max(r.modified) FROM rows r WHERE r.source = st.source AND r.modified IS NOT NULL
                 AND (r.modified > st.watermark OR st.watermark IS NULL)), st.watermark) AS watermark
FROM stored st
