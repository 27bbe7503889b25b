-- The five most frequent queries for every beginning of a query.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH asked AS (
    SELECT DISTINCT query_id, array_to_string(list_filter(string_split(regexp_replace(lower(replace(query, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), ' '), lambda w: w <> ''), ' ') AS completion
    FROM search_queries WHERE query IS NOT NULL
),
forms AS (SELECT completion, count(*) AS n_queries FROM asked WHERE completion <> '' GROUP BY completion),
typed AS (SELECT *, unnest(list_transform(range(1, length(completion) + 1), lambda i: substring(completion, 1, i))) AS typed FROM forms)
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY n_queries DESC, completion) AS position, completion, n_queries
FROM typed QUALIFY position <= 5
