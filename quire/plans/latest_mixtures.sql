-- Last written mixture of every article.
WITH parsed AS (
  SELECT path, line_no,
         TRY_CAST(regexp_extract(line, '^\(([+-]?[0-9]+),\[(.*)\]\)$', 1) AS BIGINT) AS articleid,
         list_transform(string_split(regexp_extract(line, '^\(([+-]?[0-9]+),\[(.*)\]\)$', 2), ','), lambda v: v::DOUBLE) AS theta
  FROM doc_topic_lines
  WHERE regexp_full_match(line, '\(([+-]?[0-9]+),\[([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(,[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)*)\]\)')
), parsed_ok AS (SELECT * FROM parsed WHERE articleid IS NOT NULL),
latest AS (
  SELECT articleid, theta FROM (
    SELECT *, row_number() OVER (PARTITION BY articleid ORDER BY path DESC, line_no DESC) AS rn FROM parsed_ok
  ) WHERE rn = 1
)
SELECT articleid, theta FROM latest
