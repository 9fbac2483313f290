-- Published labels of every article's two heaviest topics, comma-joined.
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
, ranked AS (
  SELECT articleid, topic, row_number() OVER (PARTITION BY articleid ORDER BY weight DESC, topic) AS r FROM (
    SELECT articleid, (generate_subscripts(theta, 1) - 1)::INTEGER AS topic, unnest(theta) AS weight FROM latest
    WHERE len(list_filter(theta, lambda x: x > 0)) > 0))
SELECT articleid, coalesce(string_agg(l.terms, ',' ORDER BY r), '') AS keywords
FROM ranked LEFT JOIN topics_5word l ON l.id = ranked.topic WHERE r <= 2 GROUP BY articleid
