-- Tokens of every training line: split at single spaces (trailing empty pieces dropped), each piece trimmed.
WITH t AS (
  SELECT path, line_no, line, regexp_replace(line, ' +$', '') AS s FROM train_lines
)
SELECT path, line_no,
  list_transform(
    CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END,
    lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS tokens
FROM t
