-- nDCG at ten per judged query.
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
q AS (SELECT DISTINCT query_id, query FROM search_queries WHERE query IS NOT NULL),
qw AS (
    SELECT DISTINCT query_id, regexp_replace(lower(replace(w, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS term
    FROM (SELECT query_id, unnest(string_split(query, ' ')) AS w FROM q)
    WHERE w <> ''
),
scores AS (SELECT query_id, doc_name, sum(tfidf) AS score FROM qw JOIN idx USING (term) GROUP BY query_id, doc_name),
top10 AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_name) AS position, doc_name, score
    FROM scores
    QUALIFY position <= 10
),
j AS (SELECT DISTINCT judgment_id, query_id, lower(doc_name) AS doc_name, grade FROM judgments),
pairs AS (SELECT query_id, doc_name, max(grade) AS max_grade, avg(grade) AS gain FROM j GROUP BY query_id, doc_name),
judged_q AS (SELECT DISTINCT query_id FROM search_queries WHERE query IS NOT NULL AND query_id IN (SELECT query_id FROM j)),
dcg AS (SELECT t.query_id, sum(coalesce(p.gain, 0) / log2(t.position + 1)) AS dcg FROM top10 t LEFT JOIN pairs p USING (query_id, doc_name) GROUP BY t.query_id),
ideal AS (SELECT query_id, gain, row_number() OVER (PARTITION BY query_id ORDER BY gain DESC, doc_name) AS r FROM pairs QUALIFY r <= 10),
idcg AS (SELECT query_id, sum(gain / log2(r + 1)) AS idcg FROM ideal GROUP BY query_id)
SELECT query_id, CASE WHEN idcg > 0 THEN coalesce(dcg, 0) / idcg END AS ndcg FROM judged_q LEFT JOIN dcg USING (query_id) LEFT JOIN idcg USING (query_id)
