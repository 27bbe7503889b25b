-- In- and out-degree per node title.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH nodes AS (SELECT * FROM (SELECT dump_file, byte_pos, nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1))) AS links FROM wiki_lines) WHERE title IS NOT NULL),
nlinks AS (SELECT title, unnest(links) AS target FROM nodes),
o AS (SELECT title, sum(len(links)) AS out_degree FROM nodes GROUP BY title),
i AS (SELECT target AS title, count(*) AS in_degree, count(DISTINCT title) FILTER (WHERE title <> target) AS in_titles FROM nlinks GROUP BY target)
SELECT title, out_degree, coalesce(in_degree, 0) AS in_degree, coalesce(in_titles, 0) AS in_titles FROM o LEFT JOIN i USING (title)
