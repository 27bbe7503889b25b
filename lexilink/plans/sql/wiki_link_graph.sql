-- Seeded node rows of the dump.
-- Reference result in DuckDB SQL over the tables registered as views.
SELECT dump_file, byte_pos, title, links, 1.0::DOUBLE / (SELECT count(*) FROM wiki_lines) AS rank FROM (SELECT dump_file, byte_pos, nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title, flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '\[\[(.*?)\]\]', 1))) AS links FROM wiki_lines) WHERE title IS NOT NULL
