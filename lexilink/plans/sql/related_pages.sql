-- The five pages most often linked from the same pages as each page.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH nodes AS (SELECT nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1))) AS links FROM wiki_lines),
l AS (SELECT DISTINCT * FROM (SELECT title AS source, unnest(links) AS target FROM nodes WHERE title IS NOT NULL) WHERE target IN (SELECT title FROM nodes)),
degree AS (SELECT target, count(*) AS n FROM l GROUP BY target),
both_linked AS (SELECT a.target AS title, b.target AS other, count(*) AS n_both FROM l a JOIN l b USING (source) WHERE a.target <> b.target GROUP BY ALL),
shares AS (SELECT title, other, n_both, n_both / (x.n + y.n - n_both) AS share FROM both_linked JOIN degree x ON x.target = title JOIN degree y ON y.target = other)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY share DESC, other) AS position, other, n_both, share
FROM shares QUALIFY position <= 5
