-- Each document's number of words, and the places at which a licence phrase stands.
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           row_number() OVER () AS document
    FROM documents
),
placed AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
),
labelled AS (
    SELECT document, place,
           CASE WHEN word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w = 'cc by nc'
                THEN 'cc-by-nc'
                ELSE CASE concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
                     WHEN 'under the mit license' THEN 'mit'
                     WHEN 'apache license version 2' THEN 'apache-2' END
           END AS label
    FROM placed
    WINDOW w AS (PARTITION BY document ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN labelled USING (document)
GROUP BY document, doc_id, n_words
