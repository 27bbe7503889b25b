-- TF-IDF search over page bodies.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH b AS (SELECT nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, unnest(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1)) AS body FROM wiki_lines),
docs AS (SELECT count(DISTINCT title) AS n FROM (SELECT nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title FROM wiki_lines) WHERE title IS NOT NULL),
toks AS (SELECT title, unnest(regexp_extract_all(regexp_replace(lower(replace(body, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), '[\p{L}\p{Nd}_]+|^[^\p{L}\p{Nd}_]+$|^[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ]|[^\p{L}\p{Nd}_\t\n\x0B\f\r ][^\p{L}\p{Nd}_]*$|[^\p{L}\p{Nd}_\t\n\x0B\f\r ](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ])?')) AS term FROM b WHERE title IS NOT NULL),
counts AS (SELECT term, title, count(*) AS tf FROM toks GROUP BY term, title),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
hits AS (
    SELECT c.title, sum((1 + log10(c.tf)) * log10(1 + (n.n // d.df))) AS score
    FROM counts c JOIN dfs d USING (term) CROSS JOIN docs n WHERE c.term IN ('the', 'eran', 'shen') GROUP BY c.title
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, title) AS position, title, score FROM hits
