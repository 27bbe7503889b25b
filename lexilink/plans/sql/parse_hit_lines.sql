-- Typed rows of well-formed stored hit lines.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH parsed AS (
    SELECT src_file, byte_pos, string_split(line, chr(9)) AS parts FROM hit_lines
),
good AS (
    SELECT src_file, byte_pos, parts[1] AS doc_name, TRY_CAST(parts[2] AS DOUBLE) AS score
    FROM parsed
    WHERE len(parts) = 2 AND parts[1] <> '' AND isfinite(TRY_CAST(parts[2] AS DOUBLE))
)
SELECT * FROM good
