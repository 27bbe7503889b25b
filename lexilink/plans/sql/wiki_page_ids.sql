-- Page id of every dump line.
-- Reference result in DuckDB SQL over the tables registered as views.
SELECT dump_file, byte_pos, CASE WHEN regexp_matches(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '+') AS BIGINT) END AS page_id FROM wiki_lines
