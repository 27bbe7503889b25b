-- Every term occurrence with its place in the line.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
    SELECT DISTINCT path, byte_pos, line, regexp_extract(path, '[^/]*$') AS doc_name
    FROM corpus_lines
    WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
),
t AS (SELECT path, byte_pos, regexp_extract_all(regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), '[\p{L}\p{Nd}_]+|^[^\p{L}\p{Nd}_]+$|^[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ]|[^\p{L}\p{Nd}_\t\n\x0B\f\r ][^\p{L}\p{Nd}_]*$|[^\p{L}\p{Nd}_\t\n\x0B\f\r ](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ])?') AS terms FROM lines)
SELECT path, byte_pos, generate_subscripts(terms, 1) - 1 AS pos, unnest(terms) AS term FROM t
