-- Training tokens whose UTF-8 encoding has more than four bytes.
WITH t AS (
  SELECT path, line_no, line, regexp_replace(line, ' +$', '') AS s FROM train_lines
), tok AS (
  SELECT path, line_no,
    list_transform(
      CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END,
      lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tokens
  FROM t
)
SELECT path, line_no, list_filter(tokens, lambda x: strlen(x) > 4) AS tokens FROM tok
