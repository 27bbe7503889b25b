-- Twenty most-linked targets.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH nodes AS (SELECT * FROM (SELECT dump_file, byte_pos, nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1))) AS links FROM wiki_lines) WHERE title IS NOT NULL),
nlinks AS (SELECT title, unnest(links) AS target FROM nodes),
c AS (SELECT target, count(*) AS occurrences, count(DISTINCT title) AS n_sources FROM nlinks GROUP BY target),
t AS (SELECT row_number() OVER (ORDER BY occurrences DESC, target) AS position, * FROM c QUALIFY position <= 20)
SELECT position, target, occurrences, n_sources, target IN (SELECT title FROM nodes) AS is_page FROM t
