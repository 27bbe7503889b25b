-- Titles on two or more lines.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH t AS (SELECT nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, CASE WHEN regexp_matches(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '+') AS BIGINT) END AS page_id FROM wiki_lines)
SELECT title, count(*) AS n_rows, list_sort(list(DISTINCT page_id) FILTER (WHERE page_id IS NOT NULL)) AS page_ids FROM t WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 2
