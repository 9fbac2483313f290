-- Well-formed keyed corpus lines: two comma-separated fields after trailing commas are removed, a 64-bit integer id.
WITH f AS (
  SELECT path, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM corpus_lines
)
SELECT path, line_no, TRY_CAST(fields[1] AS BIGINT) AS doc_id, fields[2] AS text
FROM f
WHERE len(fields) = 2 AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
