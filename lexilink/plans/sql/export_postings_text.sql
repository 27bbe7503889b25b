-- Page index as text lines.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH pairs AS (SELECT DISTINCT word, page_id FROM (SELECT CASE WHEN regexp_matches(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '^[+-]?[0-9]+$') THEN TRY_CAST(ltrim(regexp_extract_all(line, '<title>.*?</title> *<id>(.*?)</id>', 1)[-1], '+') AS BIGINT) END AS page_id, unnest(flatten(list_transform(regexp_extract_all(line, '<text.*?>(.*?)</text>', 1), lambda b: regexp_extract_all(b, '[A-Za-z]+')))) AS word FROM wiki_lines) WHERE page_id IS NOT NULL)
SELECT word || chr(9) || array_to_string(list_sort(list(page_id)), ',') AS line FROM pairs GROUP BY word
