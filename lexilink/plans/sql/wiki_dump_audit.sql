-- Usability class of every dump line.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH a AS (
    SELECT dump_file, byte_pos, line, nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, CASE WHEN regexp_matches(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '+') AS BIGINT) END AS page_id,
           len(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1)) AS n_bodies, len(flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1)))) AS n_links
    FROM wiki_lines
)
SELECT dump_file, byte_pos, title IS NOT NULL AS has_title, n_bodies, n_links, page_id,
       CASE WHEN regexp_matches(line, '^[\t\n\x0B\f\r ]*$') THEN 'blank'
            WHEN title IS NULL THEN 'no_title' WHEN page_id IS NULL THEN 'no_id' ELSE 'ok' END AS status
FROM a
