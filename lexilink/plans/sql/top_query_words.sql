-- Hundred most used query words.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH q AS (SELECT DISTINCT query_id, query FROM search_queries WHERE query IS NOT NULL),
qw AS (SELECT DISTINCT query_id, regexp_replace(lower(replace(w, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS word FROM (SELECT query_id, unnest(string_split(query, ' ')) AS w FROM q) WHERE w <> ''),
c AS (SELECT word, count(*) AS n_queries FROM qw GROUP BY word)
SELECT row_number() OVER (ORDER BY n_queries DESC, word) AS position, word, n_queries FROM c QUALIFY position <= 100
