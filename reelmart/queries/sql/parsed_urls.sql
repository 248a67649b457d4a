-- DuckDB cannot replace undecodable bytes, so this covers only bytes that UTF-8 never uses.
WITH urls AS (
    SELECT start_url AS url FROM crawl_runs UNION SELECT request_url FROM api_pages
), pairs AS (
    SELECT url, unnest(pieces) AS pair, unnest(range(len(pieces))) AS place
    FROM (SELECT url, string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&') AS pieces
          FROM urls)
), escaped AS (
    SELECT url, place,
           regexp_replace(replace(pair, '+', ' '), '%(C[01]|F[5-9A-F])', '%EF%BF%BD', 'gi') AS pair
    FROM pairs
), parameters AS (
    SELECT url, place, url_decode(split_part(pair, '=', 1)) AS name,
           url_decode(regexp_extract(pair, '(?s)=(.*)', 1)) AS text
    FROM escaped
), chosen AS (
    SELECT url,
           arg_min(text, place) FILTER (text <> '' AND name = 'operationName') AS operation,
           coalesce(arg_min(text, place) FILTER (text <> '' AND name = 'variables'), '{}') AS vars,
           coalesce(arg_min(text, place) FILTER (text <> '' AND name = 'extensions'), '{}') AS exts
    FROM parameters GROUP BY url
)
SELECT url, regexp_extract(url, '^[^?#]*') AS endpoint,
       coalesce(operation, 'AdvancedTitleSearch') AS operation_name, vars AS variables_json,
       coalesce(CASE WHEN json_type(exts, '$.persistedQuery.sha256Hash') = 'VARCHAR'
                     THEN nullif(exts ->> '$.persistedQuery.sha256Hash', '') END,
                'default') AS query_hash
FROM chosen
WHERE regexp_matches(url, '^https?://')
  AND json_type(try_cast(vars AS JSON)) = 'OBJECT' AND json_type(try_cast(exts AS JSON)) = 'OBJECT'
