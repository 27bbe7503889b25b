-- Stored index rows whose lowercased term is a query word.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH parsed AS (
    SELECT src_file, byte_pos, line,
           regexp_extract(line, '^(.*)#####([^\t]*)\t([^\t]*)$', 1) AS term,
           regexp_extract(line, '^(.*)#####([^\t]*)\t([^\t]*)$', 2) AS doc_name,
           TRY_CAST(regexp_extract(line, '^(.*)#####([^\t]*)\t([^\t]*)$', 3) AS DOUBLE) AS value,
           regexp_matches(line, '^(.*)#####([^\t]*)\t([^\t]*)$') AS shaped
    FROM index_lines
),
good AS (SELECT src_file, byte_pos, term, doc_name, value FROM parsed WHERE shaped AND isfinite(value))
SELECT * FROM good WHERE regexp_replace(lower(replace(term, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') IN ('the', 'eran', 'shen')
