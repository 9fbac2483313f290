-- (term,index) lines of a saved vocabulary; the index follows the last comma.
SELECT term, term_id FROM (
  SELECT regexp_extract(line, '^\((.*),([0-9]+)\)$', 1) AS term,
         TRY_CAST(regexp_extract(line, '^\((.*),([0-9]+)\)$', 2) AS INTEGER) AS term_id
  FROM vocab_lines WHERE regexp_full_match(line, '\((.*),([0-9]+)\)')
) WHERE term_id IS NOT NULL
