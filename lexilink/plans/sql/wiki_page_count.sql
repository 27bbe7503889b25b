-- Lines, node rows and distinct titles.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH t AS (SELECT nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title FROM wiki_lines)
SELECT count(*) AS n_lines, count(title) AS n_node_rows, count(DISTINCT title) AS n_titles FROM t
