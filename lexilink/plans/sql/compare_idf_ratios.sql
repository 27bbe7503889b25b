-- Mean nDCG at ten with either IDF ratio, and the queries that each ranks better.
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
    SELECT c.term, c.doc_name, r.ratio,
           (1 + log10(c.tf)) * log10(1 + CASE r.ratio WHEN 'floor' THEN n.n // d.df ELSE n.n / d.df END) AS tfidf
    FROM counts c JOIN dfs d USING (term) CROSS JOIN n_docs n CROSS JOIN (VALUES ('floor'), ('real')) r(ratio)
),
q AS (SELECT DISTINCT query_id, query FROM search_queries WHERE query IS NOT NULL),
qw AS (
    SELECT DISTINCT query_id, regexp_replace(lower(replace(w, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS term
    FROM (SELECT query_id, unnest(string_split(query, ' ')) AS w FROM q)
    WHERE w <> ''
),
scores AS (SELECT ratio, query_id, doc_name, sum(tfidf) AS score FROM qw JOIN idx USING (term) GROUP BY ALL),
top10 AS (
    SELECT ratio, query_id, row_number() OVER (PARTITION BY ratio, query_id ORDER BY round(score, 9) DESC, doc_name) AS position, doc_name
    FROM scores QUALIFY position <= 10
),
j AS (SELECT DISTINCT judgment_id, query_id, lower(doc_name) AS doc_name, grade FROM judgments),
pairs AS (SELECT query_id, doc_name, avg(grade) AS gain FROM j GROUP BY query_id, doc_name),
ranked AS (SELECT query_id, gain, row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS r FROM pairs QUALIFY r <= 10),
ideal AS (SELECT query_id, sum(gain / log2(r + 1)) AS idcg FROM ranked GROUP BY query_id HAVING idcg > 0),
dcg AS (SELECT ratio, query_id, sum(gain / log2(position + 1)) AS dcg FROM top10 JOIN pairs USING (query_id, doc_name) GROUP BY ALL),
quality AS (
    SELECT query_id,
           coalesce((SELECT dcg FROM dcg WHERE dcg.query_id = i.query_id AND ratio = 'floor'), 0) / idcg AS f,
           coalesce((SELECT dcg FROM dcg WHERE dcg.query_id = i.query_id AND ratio = 'real'), 0) / idcg AS r
    FROM ideal i WHERE query_id IN (SELECT query_id FROM q)
)
SELECT count(*) AS n_queries, avg(f) AS ndcg_floor, avg(r) AS ndcg_real,
       count(*) FILTER (f > r + 1e-9) AS n_floor_better, count(*) FILTER (r > f + 1e-9) AS n_real_better
FROM quality
