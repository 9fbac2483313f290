-- Long-form count vectors of numbered training documents against their own vocabulary.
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
), numbered AS (SELECT row_number() OVER (ORDER BY path, line_no) - 1 AS doc_id, tokens FROM kept),
counts AS (SELECT term, count(*) AS term_count FROM (SELECT unnest(tokens) AS term FROM kept) GROUP BY term),
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INTEGER AS term_id
  FROM (SELECT * FROM counts ORDER BY term_count DESC, term LIMIT 10000)
)
SELECT doc_id, term_id, term, count(*) AS tf
FROM (SELECT doc_id, unnest(tokens) AS term FROM numbered) JOIN vocab USING (term)
GROUP BY doc_id, term_id, term
