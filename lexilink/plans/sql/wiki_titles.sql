-- Title of every dump line.
-- Reference result in DuckDB SQL over the tables registered as views.
SELECT dump_file, byte_pos, nullif(regexp_extract_all(line, '<title>(.*?)</title>', 1)[-1], '') AS title FROM wiki_lines
