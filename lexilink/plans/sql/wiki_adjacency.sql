-- Pooled, sorted links per node title.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH nodes AS (SELECT * FROM (SELECT dump_file, byte_pos, nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1))) AS links FROM wiki_lines) WHERE title IS NOT NULL)
SELECT title, count(*) AS n_rows, list_sort(flatten(list(links))) AS links, len(flatten(list(links))) AS out_degree FROM nodes GROUP BY title
