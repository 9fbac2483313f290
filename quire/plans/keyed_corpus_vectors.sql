-- Long-form count vectors of keyed corpus lines against the saved vocabulary.
WITH f AS (
  SELECT path, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM corpus_lines
), docs AS (
  SELECT path, line_no, TRY_CAST(fields[1] AS BIGINT) AS doc_id, fields[2] AS text FROM f
  WHERE len(fields) = 2 AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
), t AS (
  SELECT *, regexp_replace(text, ' +$', '') AS s FROM docs
), tok AS (
  SELECT path, line_no, doc_id,
    list_filter(
      list_transform(
        CASE WHEN text = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END,
        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
      lambda x: length(x) >= 2 OR (length(x) = 1 AND strlen(x) = 4)) AS tokens
  FROM t
), sw AS (
  SELECT list(DISTINCT w) AS stops FROM (
    SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS w FROM stopword_lines
  ) WHERE w <> ''
), vocab AS (
  SELECT regexp_extract(line, '^\((.*),([0-9]+)\)$', 1) AS term,
         TRY_CAST(regexp_extract(line, '^\((.*),([0-9]+)\)$', 2) AS INTEGER) AS term_id
  FROM vocab_lines WHERE regexp_full_match(line, '\((.*),([0-9]+)\)')
)
SELECT path, line_no, doc_id, term_id, count(*) AS tf
FROM (SELECT path, line_no, doc_id, unnest(list_filter(tokens, lambda x: NOT list_contains(sw.stops, x))) AS term FROM tok, sw)
JOIN vocab USING (term)
WHERE term_id IS NOT NULL
GROUP BY path, line_no, doc_id, term_id
