-- Pairs graded by several assessors.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH j AS (SELECT DISTINCT judgment_id, query_id, doc_name, assessor_id, grade FROM judgments)
SELECT query_id, doc_name, count(DISTINCT assessor_id) AS n_assessors, min(grade) AS min_grade, max(grade) AS max_grade, min(grade) = max(grade) AS agree
FROM j GROUP BY query_id, doc_name HAVING count(DISTINCT assessor_id) >= 2
