-- Keyed corpus lines that cannot be read, with the first failing check.
WITH f AS (
  SELECT path, line_no, line, regexp_replace(line, ',+$', '') AS s,
         string_split(regexp_replace(line, ',+$', ''), ',') AS fields
  FROM corpus_lines
), r AS (
  SELECT path, line_no, line,
    CASE WHEN s = '' THEN 'blank'
         WHEN len(fields) <> 2 THEN 'field_count'
         WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
    END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
