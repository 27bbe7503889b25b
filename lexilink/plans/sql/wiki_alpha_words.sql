-- Every ASCII letter word of the bodies.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH b AS (SELECT dump_file, byte_pos, flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '[A-Za-z]+'))) AS words FROM wiki_lines)
SELECT dump_file, byte_pos, generate_subscripts(words, 1) - 1 AS pos, unnest(words) AS word FROM b
