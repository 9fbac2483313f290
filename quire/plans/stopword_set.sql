-- Distinct stop words: lines trimmed of code points up to U+0020, blanks dropped.
SELECT DISTINCT w AS word FROM (
  SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS w FROM stopword_lines
) WHERE w <> ''
