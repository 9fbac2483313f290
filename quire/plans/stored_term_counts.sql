-- Training term counts stored as (name, count) rows.
WITH t AS (
  SELECT path, line_no, line, regexp_replace(line, ' +$', '') AS s FROM train_lines
), tok AS (
  SELECT path, line_no, line,
    list_filter(
      list_transform(
        CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END,
        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
      lambda x: length(x) >= 2 OR (length(x) = 1 AND strlen(x) = 4)) AS tokens
  FROM t
), sw AS (
  SELECT list(DISTINCT w) AS stops FROM (
    SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS w FROM stopword_lines
  ) WHERE w <> ''
), kept AS (
  SELECT path, line_no, line, list_filter(tokens, lambda x: NOT list_contains(sw.stops, x)) AS tokens
  FROM tok, sw
)
SELECT term AS name, count(*) AS count FROM (SELECT unnest(tokens) AS term FROM kept) GROUP BY term
