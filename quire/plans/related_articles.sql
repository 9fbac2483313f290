-- Exact five nearest other articles of every article with a positive weight (quantised mixtures of length 20).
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
, pts AS (
  SELECT articleid, theta, list_transform(theta, lambda x: trunc(x * 100000)::BIGINT) AS q FROM latest WHERE len(theta) = 20),
pairs AS (
  SELECT a.articleid, b.articleid AS related_id,
    list_reduce(list_transform(range(20), lambda i: (a.q[i + 1] - b.q[i + 1]) * (a.q[i + 1] - b.q[i + 1])), lambda x, y: x + y) AS d2
  FROM pts a JOIN pts b ON a.articleid <> b.articleid
  WHERE len(list_filter(a.theta, lambda x: x > 0)) > 0)
SELECT articleid, rank, related_id, sqrt(d2::DOUBLE) / 100000.0 AS distance FROM (
  SELECT *, (row_number() OVER (PARTITION BY articleid ORDER BY d2, related_id))::INTEGER AS rank FROM pairs) WHERE rank <= 5
