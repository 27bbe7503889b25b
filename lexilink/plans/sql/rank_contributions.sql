-- Rank sent along each saved link occurrence.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH s AS (SELECT title, links, rank FROM rank_state WHERE len(links) > 0)
SELECT title, generate_subscripts(links, 1) - 1 AS pos, unnest(links) AS target, rank / len(links) AS contribution FROM s
