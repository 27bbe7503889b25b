-- Problem paths of the corpus with a reason.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH listed AS (SELECT DISTINCT path FROM corpus_files),
readp AS (SELECT DISTINCT path FROM corpus_lines),
paths AS (
    SELECT path, path IN (SELECT path FROM listed) AS listed, path IN (SELECT path FROM readp) AS has_lines,
           regexp_extract(path, '[^/]*$') AS name
    FROM (SELECT path FROM listed UNION SELECT path FROM readp)
),
per_name AS (SELECT name, count(*) AS k FROM paths GROUP BY name),
per_fold AS (SELECT lower(name) AS f, count(DISTINCT name) AS k FROM paths GROUP BY lower(name)),
r AS (
    SELECT path,
        CASE WHEN regexp_matches(name, '^[_.]') THEN 'hidden'
             WHEN has_lines AND NOT listed THEN 'unlisted'
             WHEN regexp_matches(name, '^#|#####|[\t\r\n]') THEN 'unexportable'
             WHEN pn.k > 1 THEN 'name_clash'
             WHEN pf.k > 1 THEN 'case_clash'
             WHEN listed AND NOT has_lines THEN 'empty' END AS reason
    FROM paths JOIN per_name pn USING (name) JOIN per_fold pf ON pf.f = lower(paths.name)
)
SELECT path, reason FROM r WHERE reason IS NOT NULL
