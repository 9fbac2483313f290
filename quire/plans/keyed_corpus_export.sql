-- Well-formed keyed corpus lines written back as id,text.
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM corpus_lines
)
SELECT TRY_CAST(fields[1] AS BIGINT)::VARCHAR || ',' || fields[2] AS line
FROM f
WHERE len(fields) = 2 AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
