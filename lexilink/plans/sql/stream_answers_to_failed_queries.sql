-- Changed files that hold a word of a query without a result.
-- Reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
    SELECT DISTINCT path, byte_pos, line, regexp_extract(path, '[^/]*$') AS doc_name
    FROM corpus_lines
    WHERE NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
),
toks AS (
    SELECT path, byte_pos, doc_name, unnest(regexp_extract_all(regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), '[\p{L}\p{Nd}_]+|^[^\p{L}\p{Nd}_]+$|^[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ]|[^\p{L}\p{Nd}_\t\n\x0B\f\r ][^\p{L}\p{Nd}_]*$|[^\p{L}\p{Nd}_\t\n\x0B\f\r ](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ])?')) AS term
    FROM lines
),
vocab AS (SELECT DISTINCT term FROM toks),
q AS (SELECT DISTINCT query_id, query FROM search_queries),
qw AS (
    SELECT query_id, regexp_replace(lower(replace(w, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS term
    FROM (SELECT query_id, unnest(string_split(query, ' ')) AS w FROM q WHERE query IS NOT NULL)
    WHERE w <> ''
),
answered AS (SELECT DISTINCT query_id FROM qw JOIN vocab USING (term)),
has_words AS (SELECT DISTINCT query_id FROM qw),
failed AS (SELECT DISTINCT query_id, term FROM qw WHERE query_id NOT IN (SELECT query_id FROM answered)),
changed AS (
    SELECT DISTINCT change_id, path, body FROM corpus_changes
    WHERE op = 'upsert' AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
),
bodies AS (SELECT change_id, path, unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line FROM changed),
found AS (SELECT DISTINCT change_id, path, unnest(regexp_extract_all(regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g'), '[\p{L}\p{Nd}_]+|^[^\p{L}\p{Nd}_]+$|^[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ]|[^\p{L}\p{Nd}_\t\n\x0B\f\r ][^\p{L}\p{Nd}_]*$|[^\p{L}\p{Nd}_\t\n\x0B\f\r ](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\t\n\x0B\f\r ])?')) AS term FROM bodies)
SELECT query_id, change_id, path, count(*) AS n_words FROM found JOIN failed USING (term) GROUP BY ALL
