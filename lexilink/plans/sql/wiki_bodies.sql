-- Every text body.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH b AS (SELECT dump_file, byte_pos, regexp_extract_all(line, '<text.*?>(.*?)</text>', 1) AS bodies FROM wiki_lines)
SELECT dump_file, byte_pos, generate_subscripts(bodies, 1) - 1 AS pos, unnest(bodies) AS body FROM b
