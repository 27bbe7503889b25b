-- The page that each broken link target means.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH nodes AS (SELECT * FROM (SELECT dump_file, byte_pos, nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1))) AS links FROM wiki_lines) WHERE title IS NOT NULL),
l AS (SELECT nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, unnest(flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1)))) AS target FROM wiki_lines),
broken AS (SELECT target, count(*) AS occurrences FROM l WHERE target NOT IN (SELECT title FROM nodes) GROUP BY target),
named AS (SELECT *, trim(string_split(string_split(target, '|')[1], '#')[1], ' ') AS name FROM broken)
SELECT target, occurrences, coalesce(
    (SELECT min(title) FROM nodes WHERE title = name),
    (SELECT min(title) FROM nodes WHERE regexp_replace(lower(replace(title, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') = regexp_replace(lower(replace(name, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'))
) AS page
FROM named
