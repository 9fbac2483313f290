-- Distance between each article's first and last written mixture.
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
, ends AS (
  SELECT articleid, count(*) AS n,
    first(theta ORDER BY path, line_no) AS a, first(theta ORDER BY path DESC, line_no DESC) AS b
  FROM parsed_ok GROUP BY articleid)
SELECT articleid,
  CASE WHEN len(a) = len(b) THEN sqrt(list_reduce(list_transform(range(len(a)), lambda i: (a[i + 1] - b[i + 1]) * (a[i + 1] - b[i + 1])), lambda x, y: x + y)) END AS distance
FROM ends WHERE n >= 2
