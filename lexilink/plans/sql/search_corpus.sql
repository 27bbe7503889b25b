-- Ranked hits of 'the eran shen' over the corpus.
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
hits AS (SELECT doc_name, sum(tfidf) AS score FROM idx WHERE term IN ('the', 'eran', 'shen') GROUP BY doc_name)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, doc_name) AS position, doc_name, score FROM hits
