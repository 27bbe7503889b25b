-- Ten link-rank steps from the saved state.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH nodes AS (SELECT title, links, rank FROM rank_state),
n AS (SELECT 1),
titles AS (SELECT DISTINCT title FROM nodes),
merged AS (SELECT title, flatten(list(links)) AS links FROM nodes GROUP BY title),
c1 AS (SELECT unnest(links) AS target, rank / len(links) AS c FROM nodes WHERE len(links) > 0),
r1 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c1 c ON c.target = t.title GROUP BY t.title),
c2 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r1 r USING (title) WHERE len(m.links) > 0),
r2 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c2 c ON c.target = t.title GROUP BY t.title),
c3 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r2 r USING (title) WHERE len(m.links) > 0),
r3 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c3 c ON c.target = t.title GROUP BY t.title),
c4 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r3 r USING (title) WHERE len(m.links) > 0),
r4 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c4 c ON c.target = t.title GROUP BY t.title),
c5 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r4 r USING (title) WHERE len(m.links) > 0),
r5 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c5 c ON c.target = t.title GROUP BY t.title),
c6 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r5 r USING (title) WHERE len(m.links) > 0),
r6 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c6 c ON c.target = t.title GROUP BY t.title),
c7 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r6 r USING (title) WHERE len(m.links) > 0),
r7 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c7 c ON c.target = t.title GROUP BY t.title),
c8 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r7 r USING (title) WHERE len(m.links) > 0),
r8 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c8 c ON c.target = t.title GROUP BY t.title),
c9 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r8 r USING (title) WHERE len(m.links) > 0),
r9 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c9 c ON c.target = t.title GROUP BY t.title),
c10 AS (SELECT unnest(m.links) AS target, r.rank / len(m.links) AS c FROM merged m JOIN r9 r USING (title) WHERE len(m.links) > 0),
r10 AS (SELECT t.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(c.c), 0) AS rank FROM titles t LEFT JOIN c10 c ON c.target = t.title GROUP BY t.title)
SELECT title, rank FROM r10
