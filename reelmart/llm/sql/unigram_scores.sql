-- Each document's log10 probability under smoothed unigram counts. The end token is the empty word.
WITH split AS (
    SELECT doc_id, coalesce(crc32(doc_id::VARCHAR) % 5 = 1, false) AS held_out,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') || [''] AS tokens,
           row_number() OVER () AS document
    FROM documents
),
occurrences AS (SELECT document, doc_id, held_out, unnest(tokens) AS token FROM split),
counts AS (SELECT token, count(*) AS seen FROM occurrences WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5::DOUBLE) / (total + 0.5 * (kinds + 1)))) AS base_score
FROM occurrences LEFT JOIN counts USING (token), totals
GROUP BY document, doc_id, held_out, total
