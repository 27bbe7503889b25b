-- Documents whose stored index entries differ from fresh ones.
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
n_docs AS (SELECT count(DISTINCT path) AS n FROM corpus_files),
counts AS (SELECT term, lower(doc_name) AS doc_name, count(*) AS tf FROM toks GROUP BY term, lower(doc_name)),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
idx AS (
    SELECT c.term, c.doc_name, c.tf, d.df,
           log10(1 + (n.n // d.df)) AS idf,
           (1 + log10(c.tf)) * log10(1 + (n.n // d.df)) AS tfidf
    FROM counts c JOIN dfs d USING (term) CROSS JOIN n_docs n
),
parsed AS (
    WITH parsed AS (
    SELECT src_file, byte_pos, line,
           regexp_extract(line, '^(.*)#####([^\t]*)\t([^\t]*)$', 1) AS term,
           regexp_extract(line, '^(.*)#####([^\t]*)\t([^\t]*)$', 2) AS doc_name,
           TRY_CAST(regexp_extract(line, '^(.*)#####([^\t]*)\t([^\t]*)$', 3) AS DOUBLE) AS value,
           regexp_matches(line, '^(.*)#####([^\t]*)\t([^\t]*)$') AS shaped
    FROM index_lines
),
good AS (SELECT src_file, byte_pos, term, doc_name, value FROM parsed WHERE shaped AND isfinite(value))
SELECT * FROM good
),
held AS (SELECT term, regexp_replace(lower(replace(doc_name, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS doc_name, sum(value) AS value FROM parsed GROUP BY ALL)
SELECT doc_name, count(*) FILTER (value IS NULL) AS n_missing, count(*) FILTER (tfidf IS NULL) AS n_extra,
       count(*) FILTER (abs(value - tfidf) > 1e-9) AS n_changed
FROM held FULL JOIN idx USING (term, doc_name)
GROUP BY doc_name HAVING n_missing + n_extra + n_changed > 0
