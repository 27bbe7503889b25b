-- Distinct listed paths, empty ones and hidden ones.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH p AS (SELECT path, max(size_bytes) AS size_bytes FROM corpus_files GROUP BY path)
SELECT count(*) AS n_docs, count(*) FILTER (WHERE size_bytes = 0) AS n_empty,
       count(*) FILTER (WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')) AS n_hidden
FROM p
