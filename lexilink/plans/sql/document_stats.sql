-- Lines, terms and distinct terms per document.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
    SELECT DISTINCT path, byte_pos, line, regexp_extract(path, '[^/]*$') AS doc_name
    FROM corpus_lines
    WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
),
toks AS (
    SELECT path, byte_pos, doc_name, unnest(regexp_extract_all(regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), '[\p{L}\p{Nd}_]+|^[^\p{L}\p{Nd}_]+$|^[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ]|[^\p{L}\p{Nd}_\t\n\x0B\f\r ][^\p{L}\p{Nd}_]*$|[^\p{L}\p{Nd}_\t\n\x0B\f\r ](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ])?')) AS term
    FROM lines
),
names AS (
    SELECT regexp_extract(path, '[^/]*$') AS doc_name FROM corpus_files
    WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
    UNION SELECT doc_name FROM lines
),
nl AS (SELECT doc_name, count(*) AS n_lines FROM lines GROUP BY doc_name),
nt AS (SELECT doc_name, count(*) AS n_terms, count(DISTINCT term) AS n_distinct_terms FROM toks GROUP BY doc_name)
SELECT doc_name, coalesce(n_lines, 0) AS n_lines, coalesce(n_terms, 0) AS n_terms,
       coalesce(n_distinct_terms, 0) AS n_distinct_terms
FROM names LEFT JOIN nl USING (doc_name) LEFT JOIN nt USING (doc_name)
