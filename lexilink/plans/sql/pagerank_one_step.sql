-- One link-rank step from the saved state.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH nodes AS (SELECT title, links, rank FROM rank_state),
n AS (SELECT 1),
titles AS (SELECT DISTINCT title FROM nodes),
merged AS (SELECT title, flatten(list(links)) AS links FROM nodes GROUP BY title),
c1 AS (SELECT unnest(links) AS target, rank / len(links) AS c FROM nodes WHERE len(links) > 0),
r1 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c1 c ON c.target = t.title GROUP BY t.title)
SELECT r1.title, r1.rank, len(m.links) AS out_degree FROM r1 JOIN merged m USING (title)
